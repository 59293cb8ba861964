"""The corpus pipeline on a small table with planted copies, passages and junk."""

import corpus_pipeline
from scrubline.sources.tables import read_table


def test_every_stage_keeps_the_columns_and_takes_effect(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    before, sizes = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, small_dir).checkpoint()
        assert after.columns == docs.columns, name
        sizes.append(after.count())
        before = after
    assert docs.count() >= sizes[0] >= sizes[1] == sizes[2] == sizes[3] > 0
    assert before.where("text rlike '[a-z]+[.][0-9]+@mail'").count() == 0
    assert before.where("n_chars <> length(text)").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, before, small_dir)
    assert pieces.selectExpr("count(DISTINCT id)").first()[0] == sizes[-1]


def test_a_short_passage_goes_and_other_text_stays(spark, small_dir):
    # The passage has 52 short words and 280 bytes; it is made up for the test.
    passage = " ".join(f"{word}{n}" for n, word in zip(range(10, 62), ["ab", "cde", "fgh", "ij"] * 13))
    rows = [(n, f"Text {n} begins here in its own way. {passage} It ends as number {n}.", "mine") for n in range(2)]
    rows += [(9, "Nothing in this one is found elsewhere.", "mine"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality string")
    left = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, small_dir).collect()}
    assert [left[n]["text"] for n in range(2)] == ["Text 00.", "Text 11."]
    assert [left[n]["text"] for n in (9, 10)] == [rows[2][1], None]
    assert left[9].asDict().keys() == {"doc_id", "text", "quality"}
    kept = corpus_pipeline.keep_good_documents(spark, docs, small_dir)
    assert kept.columns == docs.columns and {r["quality"] for r in kept.collect()} <= {"mine", None}
