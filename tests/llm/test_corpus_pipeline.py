"""Stages of the corpus pipeline on rows made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_labels_stay(spark):
    texts = ["some words", "中文", None, "", "123 !?"]
    docs = spark.createDataFrame([(number, text, None, "x", len(text or "")) for number, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert sorted((row["doc_id"], row["text"], row["lang"]) for row in kept) == [(0, "some words", None), (1, "中文", None)]


def test_secrets_are_hidden_and_lengths_counted_anew(spark):
    # The password is made up for this test.
    text = 'we set password = "Tr0ub4dor&3" there'
    docs = spark.createDataFrame([(1, text, "en", "x", len(text)), (2, None, None, "x", None)], SCHEMA)
    rows = {row["doc_id"]: row for row in corpus_pipeline.hide_secrets(spark, docs, "").collect()}
    assert rows[1]["text"] == 'we set password = "[secret]" there' and rows[1]["n_chars"] == len(rows[1]["text"])
    assert rows[2]["text"] is None


def lines(name, count):
    return " ".join(f"{name}{number}" for number in range(count))


def test_one_document_of_each_group_of_near_copies_stays(spark):
    texts = [lines("a", 300), lines("b", 300), lines("a", 300), lines("a", 299) + " end", None, ""]
    docs = spark.createDataFrame([(number, text, "en", "x", 0) for number, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 4]


def test_repeated_passages_stay_in_their_first_document_only(spark):
    shared = lines("s", 60)
    texts = [f"one {shared} two", f"three {shared} four", shared, "short text", None, " ", f"five {lines('s', 49)} six"]
    docs = spark.createDataFrame([(number, text, "en", "x", 0) for number, text in enumerate(texts)], SCHEMA)
    rows = {row["doc_id"]: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    expected = {0: texts[0], 1: "three  four", 3: "short text", 4: None, 5: " ", 6: texts[6]}
    assert {number: row["text"] for number, row in rows.items()} == expected
    assert all(row["n_chars"] == (None if row["text"] is None else len(row["text"])) for row in rows.values())


def test_all_stages_on_a_small_table(spark, tmp_path):
    # The password is made up for this test.
    texts = [f"{lines('word', 200)} password = \"Tr0ub4dor&3\" end", lines("other", 3000), lines("other", 3000), None, "", "123"]
    docs = spark.createDataFrame([(number, text, "en", "x", len(text or "")) for number, text in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in pieces} == {0, 1}
    for doc_id in (0, 1):
        own = sorted((row["piece"], row["start"], row["length"]) for row in pieces if row["doc_id"] == doc_id)
        assert [start for _, start, _ in own] == [sum(length for _, _, length in own[:at]) for at in range(len(own))]
    used = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == used.get(row["sequence_id"], 0)
        used[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(used.values()) <= 2048


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
