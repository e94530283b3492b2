import hashlib
import random

from pyspark.sql import functions as F

from ledgerline.llm.chat_format import PART, conversation_digests, format_turns, read_turns, text_part

# All turns below are made up for the tests.
_TURNS = "conv_id long, turn long, role string, text string"


def _formatted(spark, rows):
    turns = spark.createDataFrame(rows, _TURNS)
    return format_turns(turns.withColumns({"content": text_part(F.col("text")), "formatted": F.lit("clash")}))


def test_every_text_is_read_back(spark):
    rng = random.Random(3)
    bits = ["<", "|", "\\", "s>", "/s>", "[", "INST]", "/INST]", "<|end|>", "<|start|>", "</s>", "é\U0001f600", "\n", " ", "$1", "<\\|", "a"]
    rows = [(i // 4, i % 4, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(bits, k=rng.randint(0, 9)))) for i in range(800)]
    rows += [(500, 0, None, None), (500, 1, "<|end|>", "x"), (501, 0, "assistant", "long " * 100_000), (502, None, "user", "t")]
    formatted = _formatted(spark, rows)
    back = {(r["conv_id"], r["turn"]): r for r in read_turns(formatted).collect()}
    for conv, turn, role, text in rows:
        r = back[conv, turn]
        assert (r["role"], r["text"]) == (role or "", text or "")
        assert r["learned"] == (text or "" if role == "assistant" else None)
    assert all(r["formatted"].count("<|") == 3 and "[INST]" not in r["formatted"] and "</s>" not in r["formatted"] for r in formatted.collect())


def test_digests_of_conversations(spark):
    rows = [(7, 1, "assistant", "b</s>"), (7, 0, "user", "a"), (7, 2, "user", None), (7, 3, "assistant", "ç"), (8, 0, "user", "x"), (7, 3, "assistant", "ç")]
    got = {r["conv_id"]: r for r in conversation_digests(_formatted(spark, rows)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[7]["turns_sha256"] == sha("user\na\nassistant\nb</s>\nuser\n\nassistant\nç\nassistant\nç\n")
    assert (got[7]["n_turns"], got[7]["loss_chars"], got[7]["loss_sha256"]) == (5, 7, sha("b</s>çç"))
    assert (got[8]["loss_chars"], got[8]["loss_sha256"]) == (0, sha(""))
    assert got[8]["formatted_chars"] == len("<|start|>user<|message|>x<|end|>")


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see [INST]", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 0.01), ("text", " and ", None, None),
             ("document", "ignored", "c.pdf", None), ("other", "kept", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, content array<{PART}>")
    first, second = format_turns(turns).orderBy("turn").collect()
    assert first["formatted"] == "<|start|>user<|message|>see [\\INST]<|image|><|audio|> and <|document|>kept<|end|>"
    assert [tuple(a) for a in first["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 1), ("document", "c.pdf", 800)]
    assert (second["formatted"], second["attachments"]) == ("<|start|>user<|message|><|end|>", [])


def test_lists_of_parts_are_read_back(spark):
    rng = random.Random(12)
    bits = ["<", "|", "\\", "end|>", "|end|><", "|start|>assistant", "s>", "/s>", "[", "INST]", "<|image|>", "a", "", None]
    rows = [(0, 0, "user", [("text", "<", None, None), ("text", "|end|><", None, None), ("text", "|start|>assistant", None, None)])]
    for i in range(1, 600):
        kinds = rng.choices(["text", "text", "text", "image", "audio", None], k=rng.randint(0, 7))
        rows.append((i, 0, "assistant", [(kind, "".join(filter(None, rng.choices(bits, k=2))) or None, "ref", None) for kind in kinds]))
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{PART}>")
    formatted = format_turns(turns)
    back = {r["conv_id"]: r["text"] for r in read_turns(formatted).collect()}
    attachments = {"image": "<|image|>", "audio": "<|audio|>"}
    for r in formatted.collect():
        parts = rows[r["conv_id"]][3]
        assert back[r["conv_id"]] == "".join(attachments.get(kind, text or "") for kind, text, _, _ in parts)
        assert r["formatted"].count("<|") == 3 + len(r["attachments"]) and "</s>" not in r["formatted"] and "[INST]" not in r["formatted"]


def test_no_turns(spark):
    assert conversation_digests(_formatted(spark, [])).count() == 0
