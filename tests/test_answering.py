"""Questions answered from raw reports with models made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.answering import report_question_answering


def shared_letters():
    """A made-up scorer: how many different letters question and text share."""
    def load():
        return lambda questions, texts: [len(set(q) & set(t)) for q, t in zip(questions, texts)]

    return load


def by_question():
    """A made-up generator that knows a program for each question."""
    programs = {"sum?": "add(1, 2), multiply(#0, 3)", "more?": "greater(5, 4)", "total?": "table_sum(sales, none)", "bad?": "add(1", "none?": None}

    def load():
        return lambda texts: [programs[t.split(" [SEP] ")[0]] for t in texts]

    return load


def test_answers_and_stored_steps(spark, small_dir, tmp_path):
    schema = spark.read.parquet(f"{small_dir}/reports.parquet").schema
    table = [["", "2019", "2020"], ["sales", "10", "32"]]

    def report(name, question, pre=("up sum .", None), table=table, exe_ans="7"):
        asked = None if question == "-" else {"question": question, "exe_ans": exe_ans}
        return {"id": name, "pre_text": list(pre), "post_text": None, "table": table, "qa": asked}

    rows = [report("a", "sum?"), report("a", "sum?"), report("b", "more?"), report("c", "total?"), report("d", "bad?"),
            report("e", "none?", table=None), report("f", "sum?", pre=(), table=None), report("g", None), report("h", "-"),
            report("i", "sum?"), report("i", "more?")]
    folder = str(tmp_path / "tables")
    spark.createDataFrame([{f: r.get(f) for f in schema.names} for r in rows], schema).write.parquet(f"{folder}/reports.parquet")
    out = report_question_answering(spark, folder, shared_letters(), by_question(), batch_size=2, path=str(tmp_path / "out"))
    got = {r.id: (r.program, r.valid, r.answer, r.value) for r in out.collect()}
    assert got == {
        "a": ("add(1, 2), multiply(#0, 3)", True, "9.0", 9.0), "b": ("greater(5, 4)", True, "yes", None),
        "c": ("table_sum(sales, none)", True, "42.0", 42.0), "d": ("add(1", False, None, None), "e": ("", True, None, None)}
    ranked = spark.read.parquet(str(tmp_path / "out" / "ranked_evidence")).filter("report_id = 'a'").orderBy("rank")
    assert [r.cand_key for r in ranked.collect()][0] == "text_0" and ranked.count() == 4
    inputs = spark.read.parquet(str(tmp_path / "out" / "generator_inputs"))
    assert inputs.filter(F.col("input_text").startswith("sum? [SEP] up sum .")).count() == 1
