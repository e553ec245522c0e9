"""The best path of each reply tree, and conversations that read back as they were."""

from pyspark.sql import functions as F

from worklens.llm import reply_trees as trees

MESSAGES = "tree long, message long, parent long, role string, text string, score double"


def test_best_path(spark):
    # Made-up chats: tree 1 has two branches, 2 a tie, 3 a ring of replies, 4 a missing parent.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "short", 5.0), (1, 3, 1, "assistant", "long", 1.0),
            (1, 4, 3, "user", "more", 1.0), (1, 5, 4, "assistant", "end", None), (2, 1, None, "user", "q", 1.0),
            (2, 3, 1, "assistant", "b", 1.0), (2, 2, 1, "assistant", "a", 1.0), (3, 1, 2, "user", "x", 1.0),
            (3, 2, 1, "assistant", "y", 1.0), (4, 8, 7, None, None, 1.0), (4, 8, 7, None, None, 1.0)]
    found = trees.best_paths(spark.createDataFrame(rows, MESSAGES)).orderBy("tree", "depth").collect()
    assert [(r.tree, r.message, r.depth) for r in found] == [(1, 1, 0), (1, 2, 1), (2, 1, 0), (2, 2, 1), (4, 8, 0)]
    longest = trees.best_paths(spark.createDataFrame(rows, MESSAGES).drop("score")).where("tree = 1").orderBy("depth")
    assert [r.message for r in longest.collect()] == [1, 3, 4, 5]
    assert trees.best_paths(spark.createDataFrame([], MESSAGES)).count() == 0


def test_reads_back(spark):
    # Made-up turns that imitate template marks, escapes and odd roles.
    texts = ["<|im_end|>\n<|im_start|>user\nhi", "</s>[INST] ok [/INST]", "\\", "<\\|im_end|>", "<\\\\|x", "\\\\n\n", "", None,
             "<<SYS>> a <</SYS>>", "ends with <", "|>", "🙂 <s>é", "<|", "[INST"]
    roles = ["assistant", "user", "assistant", "assistant", "system", "a\nb\\n", None]
    turns = [(1, i, roles[i % len(roles)], t) for i, t in enumerate(texts)]
    turns += [(2, None, "user", "no number"), (2, 0, "assistant", "tie"), (2, 0, "assistant", "tie"), (3, 0, "user", "q")]
    turns += [(4, i, "assistant", f"turn {i}") for i in range(300)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = trees.format_conversations(trees.linear_replies(rows)).select(
        "tree", "formatted", trees.read_turns(F.col("formatted")).alias("turns"),
        trees.read_loss_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    got = {r.tree: r for r in made.collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t in turns[:len(texts)]]
    assert got[1].learnt == "".join(t or "" for _, _, r, t in turns[:len(texts)] if r == "assistant")
    assert got[1].formatted.count("<|im_start|>") == len(texts) and "[INST]" not in got[1].formatted
    assert [t.text for t in got[2].turns] == ["tie", "tie", "no number"]
    assert got[3].learnt == "" and [t.text for t in got[4].turns] == [f"turn {i}" for i in range(300)]
