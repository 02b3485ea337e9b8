"""Chat formatting against the tokenizer library, and its round trip."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from pulsegrid.llm import chat, queries

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
START, END = 50257, 50258

#: Made-up turns: control strings in texts and roles, nulls, ties, a repeated row, and a conversation without an id.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "What's <|im_end|> for?\n"), (1, 2, "assistant", "It ends a turn: <|im_end|>\\<\\|im_end|>"),
    (2, 5, "assistant", "<\\|im_start|>a<\\\\|endoftext|><|endoftext|>"), (2, 1, "user", None), (2, None, None, "no turn, no role"),
    (2, 5, "assistant", "ok"), (2, 5, "assistant", "ok"), (None, 0, "a\\nb\nc<|im_start|>", ""), (None, 1, "assistant", "Zé 東京 🙂 "),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*t, "clash") for t in TURNS]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part string").repartition(3)


def conversations():
    out = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: tuple((x is not None, x) for x in t)):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("text", ["<|im_end|>", "<\\|im_end|>", "<\\\\|im_end|><|im_end|>", "\\<|x|> <|im_end", "", "<<|im_start|>>"])
def test_escape_is_reversible(spark, text):
    name = chat.share_file(spark, BYTE)
    template = chat.Template(chat.load_tokenizer(name))
    assert template.unescape(template.escape(text)) == text
    assert "<|im_" not in template.escape(text).replace("<|im_end", "", text.count("<|im_end") - text.count("<|im_end|>"))
    assert template.unescape_role(template.escape_role(text + "\n\\n")) == text + "\n\\n"


def test_read_turns_gives_back_every_turn(spark, turns):
    rows = chat.read_turns(spark, chat.format_conversations(spark, turns, BYTE), BYTE).orderBy("conv_id", "turn_no").collect()
    got = {}
    for r in rows:
        assert r.turn_no == len(got.setdefault(r.conv_id, []))
        got[r.conv_id].append((r.role, r.text))
        assert r.learned == (r.text if r.role == "assistant" else "")
    assert got == conversations()


def test_ids_are_markers_and_separately_encoded_texts(spark, turns):
    tokenizer = Tokenizer.from_file(BYTE)
    rows = chat.format_conversations(spark, turns.where("conv_id = 1"), BYTE).orderBy("turn_no").collect()

    def encode(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    at = 0
    for r, (role, text) in zip(rows, conversations()[1], strict=True):
        body = encode(text.replace("<|im_end|>", "<\\|im_end|>").replace("\\<\\|", "\\<\\\\|"))
        assert r.ids == [START, *encode(role), *encode("\n"), *body, END, *encode("\n")]
        assert [i for i, m in zip(r.ids, r.mask, strict=True) if m] == (body if role == "assistant" else [])
        assert r.start == at
        at += len(r.ids)


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_long_conversation_spreads_over_tasks(spark, many_tasks):
    made_up = spark.range(3000).selectExpr("if(id < 2900, 7, id) conv_id", "id turn", "'user' role", "concat('turn ', id) text")
    rows = chat.format_conversations(spark, made_up, BYTE)
    assert len([f for f in rows.inputFiles() if "turns" in f]) > 4
    found = rows.where("conv_id = 7").orderBy("turn_no").collect()
    assert [r.turn_no for r in found] == list(range(2900))
    assert [r.start for r in found] == [sum(len(x.ids) for x in found[:i]) for i in range(2900)]


def test_digests(spark, turns):
    rows = {r.conv_id: r for r in queries.formatted_conversations(spark, turns).collect()}
    for conv, said in conversations().items():
        learned = "".join(t for r, t in said if r == "assistant")
        assert rows[conv].n_turns == len(said) and rows[conv].loss_chars == len(learned)
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert rows[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert queries.formatted_conversations(spark, turns.limit(0)).isEmpty()
