"""Formatted conversations read back to their turns, and the mask covers what is trained."""

import hashlib
import random

from pressroom.llm import chat_format
from pressroom.llm.chat_format import format_conversations, format_digests, read_turns, unescape

# Invented turns: markers, half markers and backslashes in every position.
PARTS = ["<|end|>", "<|turn|>", "<|text|>", "<", "|", "\\", "<\\|", "<\\\\|end|>", "é", "🙂", "\n", "hello", ""]
SCHEMA = "conv_id long, turn long, role string, text string, n_turns string"


def _conversations(seed):
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(40)]:
        for turn in range(rng.choice((1, 2, 5, 60))):
            text = "".join(rng.choices(PARTS, k=rng.randrange(8)))
            rows.append((conv, turn, rng.choice(("user", "assistant", "system", "<|text|>", None)), rng.choice((text, None)), "x"))
    return rows


def test_round_trip(spark, monkeypatch):
    for chunk in (1, 32 << 20):
        monkeypatch.setattr(chat_format, "CHUNK_BYTES", chunk)
        rows = _conversations(chunk)
        formatted = {r.conv_id: r for r in format_conversations(
            spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
        assert len(formatted) == 41
        for conv, out in formatted.items():
            turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
            assert read_turns(out.formatted) == turns and out.n_turns == len(turns)
            masked = [unescape(out.formatted[a:b]) for a, b in zip(out.loss_starts, out.loss_ends)]
            assert masked == [text for role, text in turns if role == "assistant"]


def test_digests(spark):
    rows = [(1, 1, "assistant", "b|<|é", ""), (1, 0, "user", "a", "")]
    found = format_digests(format_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[:5] == (1, 2, sha("user\na\nassistant\nb|<|é\n"), 5, sha("b|<|é"))
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
