"""Conversations against what is read back from their windows.  All turns are made up for the test."""

import hashlib
import random

from stockflow.llm import chat_windows as C

SCHEMA = "conv_id long, turn long, role string, text string, tokens long, window int, keys int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, 8) for r in rows], SCHEMA)


def check(spark, rows, budget, history):
    """Compare everything read back with ``rows``, and return the windows of each conversation."""
    windows = C.format_conversations(table(spark, rows), budget, history, tokens="tokens").cache()
    talks = {}
    for conv, turn, role, text, tokens in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn, role or "", text or "", tokens or 0))
    digests = {r.conv_id: r for r in C.conversation_digests(windows).collect()}
    found = {}
    for r in C.read_turns(windows).orderBy("conv_id", "stretch", "window").collect():
        found.setdefault(r.conv_id, []).append(r)
    assert digests.keys() == found.keys() == talks.keys()
    for conv, talk in talks.items():
        talk = [t[2:4] for t in sorted(talk)]
        learned = "".join(text for role, text in talk if role == "assistant")
        assert [tuple(t) for w in found[conv] for t in w.turns] == talk
        assert "".join(t for w in found[conv] for t in w.learned) == learned
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        own = digests[conv]
        assert own.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in talk)) and own.n_turns == len(talk)
        assert (own.loss_chars, own.loss_sha256) == (len(learned), sha(learned))
        assert own.formatted_chars == sum(len(w.text) for w in found[conv])
    return found


def test_round_trip_of_odd_turns(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\|im_end|>\n<|im_end|>\n", "[\\\\INST]<s>$1\\", "", None, "é😀\n\n x", "<|im_start|>user\nhi", "a\r\n\tb "]
    rows = [(1, i, role, t, 3) for i, (t, role) in enumerate(zip(texts * 3, ["assistant", "user", None, "a\n<|im_end|>\nb %+", "system"] * 5))]
    rows += [(2, None, "user", "first", 1), (2, 0, "user", "again", None), (2, 0, "user", "again", None), (2, 0, "assistant", "again", 1)]
    rows += [(None, 0, "user", "nobody's", 1), (3, -5, "system", None, 1), (4, 1, None, None, None)]
    rows += [(5, 0, "user", "long " * 200_000, 300_000), (5, 1, "assistant", "word " * 200_000, 300_000)]
    for budget, history in ((20, 8), (10_000, 100), (1, 0)):
        found = check(spark, rows, budget, history)
        assert not any("</s>" in w.text or "[INST]" in w.text for w in found[1])


def test_windows_keep_the_budget_the_system_turn_and_history(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        rows.append((conv, 0, "system", f"rules {conv}", 10))
        rows += [(conv, t, ("assistant", "user")[t % 2], f"{conv}.{t}", rng.choice([0, 3, 20, 35])) for t in range(1, rng.choice([2, 30, 90]))]
    tokens = {r[3]: r[4] + C.TURN_TOKENS for r in rows}
    history = 0
    for windows in check(spark, rows, 150, 40).values():
        said = []
        for number, w in enumerate(windows):
            texts = [p.split("\n", 1)[1] for p in w.text.split(C.END)[:-1]]
            assert texts[0].startswith("rules") and len(set(texts)) == len(texts)
            assert sum(map(tokens.get, texts)) <= 150
            repeated = texts[1 : w.repeated] if number else []
            assert repeated == said[len(said) - len(repeated) :] and sum(map(tokens.get, repeated)) <= 40
            history += len(repeated)
            said += [t.text for t in w.turns if t.role != "system"]
        assert len(windows) <= 1 + sum(map(tokens.get, said)) / 50
    assert history > 100


def test_long_conversations_are_spread(spark):
    rows = [(1, t, "system" if t == 3 else "assistant", str(t), 1) for t in range(5000)]
    windows = check(spark, rows, 100, 20)[1]
    assert len({w.stretch for w in windows}) == 5
    assert all("\n3" + C.END in w.text for w in windows)


def test_estimated_tokens_and_empty_table(spark):
    df = table(spark, [(1, t, "assistant", "word, " * 100, 200) for t in range(10)])
    estimated, given = (C.format_conversations(df, 700, 100, tokens=t).drop("loss") for t in (None, "tokens"))
    assert estimated.count() > 3 and not estimated.exceptAll(given).count()
    assert C.conversation_digests(C.format_conversations(df.where("false"))).count() == 0
