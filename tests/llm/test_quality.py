import os
import re
from collections import Counter

from pyspark.sql import functions as F

from spendgrid.llm import quality
from spendgrid.llm.tables import corpus_table


def counts_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_counts_follow_their_definition(spark, data_root):
    texts = [r.text for r in corpus_table(spark, f"{data_root}/odd", "documents").select("text").limit(300).collect()]
    # Invented texts with overlapping windows, unusual spaces and blank lines.
    texts += [None, "", " \n\t", "a a a a", "a b c a b c a b", "x y z\nx y z\n \n\x1cq\x85r\xa0s", "é b c d é b c", "a b c d b c d e"]
    for text in texts:
        assert quality.text_counts(text) == counts_by_definition(text)


def test_held_out_documents(spark, data_root):
    """A forest fitted on the labels of even keys tells odd keys apart."""
    docs = corpus_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")
    labels = corpus_table(spark, f"{data_root}/sf0.01", "labels")
    forest = quality.fit_quality_forest(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.judge(docs, forest).join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed")
    good, lost, bad, caught = rows.select(
        F.sum("quality"), F.sum(F.expr("int(quality = 1 AND NOT kept)")), F.sum(1 - F.col("quality")),
        F.sum(F.expr("int(quality = 0 AND NOT kept)"))).first()
    assert lost <= 0.03 * good and caught >= 0.9 * bad > 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (1, None, True), (None, "few words", None)], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([(1, 1), (None, 0), (7, None)], "doc_id long, quality int")
    forest = quality.fit_quality_forest(docs, labels)
    rows = quality.judge(docs, forest)
    assert rows.columns == ["doc_id", "text", *quality.COUNTS, "base_failed", "kept"]
    assert [(r.doc_id, r.n_words, r.base_failed, r.kept) for r in rows.orderBy("n_words").collect()] == \
        [(1, 0, True, False), (1, 0, True, False), (None, 2, True, False)]
    assert quality.judge(docs.limit(0), None).count() == 0


def test_labels_of_one_kind_reject_nothing_more(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{text} {i}") for i in range(5)], "doc_id long, text string")
    forest = quality.fit_quality_forest(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert quality.judge(docs, forest).where("kept").count() == 5
