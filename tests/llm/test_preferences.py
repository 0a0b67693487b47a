from pyspark.sql import functions as F

from spendgrid.llm.preferences import preference_rows

SCHEMA = "pair_id long, turn long, role string, text string"


def said(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_pairs(spark):
    # Invented chats.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because."),
              (2, 0, "user", "Same"), (2, 0, "user", "Same"), (3, 0, "user", None), (3, 1, None, "x"), (None, 0, "user", "lost"), (4, 0, "user", "only")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "No"), (1, 4, "user", "Oh"),
                (1, 5, "assistant", "é!"), (2, 0, "user", "Same"), (3, 0, "user", ""), (3, 1, "user", "x"), (3, 2, "assistant", "y")]
    left = spark.createDataFrame(chosen, SCHEMA).withColumn("won", F.lit(1))
    rows = {r.pair_id: r for r in preference_rows(left, spark.createDataFrame(rejected, SCHEMA)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    one = rows[1]
    assert one.prompt == said("user", "Hi") + said("assistant", "Hello") + said("user", "Why?") and one.prompt_turns == 3
    assert one.chosen == said("assistant", "Because.")
    assert one.rejected == said("assistant", "No") + said("user", "Oh") + said("assistant", "é!")
    trained = [one.rejected[s.start : s.start + s.length] for s in one.rejected_spans]
    assert trained == ["No<|im_end|>\n", "é!<|im_end|>\n"]
    assert (rows[2].prompt_turns, rows[2].chosen, rows[2].rejected, rows[2].chosen_spans) == (1, "", "", [])
    assert (rows[3].prompt_turns, rows[3].chosen, rows[3].rejected) == (2, "", said("assistant", "y"))
    assert (rows[4].prompt, rows[4].chosen, rows[4].rejected) == ("", said("user", "only"), "")


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert preference_rows(none, none).count() == 0
