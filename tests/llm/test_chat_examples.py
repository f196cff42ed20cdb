from flightmart.llm.chat_examples import expand_turns, read_back

# Made-up conversations.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "user", "<|end|><\\|x"),
    (1, 3, "assistant", "<\\\\|text|> [\\INST]"), (1, 4, "user", "bye"),
    (2, 0, "user", None), (2, 0, "user", None), (2, None, None, "x"),
    (3, 0, "assistant", ""), (None, 0, "assistant", "<" * 50000),
]


def test_one_example_per_assistant_turn(spark):
    turns = spark.createDataFrame([(*t, "y") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    rows = sorted((r for r in expand_turns(turns).collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [r.loss_end > r.loss_start for r in rows] == [True, True, False]
    assert all(b.text.startswith(a.text) for a, b in zip(rows, rows[1:]))
    assert rows[0].text == "<|turn|>user<|text|>hi<|end|><|turn|>assistant<|text|><\\/s>[\\INST] ok [\\/INST]<|end|>"


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(expand_turns(turns)).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [(t.role, t.text) for t in got[conv].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert got[conv].loss == "".join(t[3] for t in own if t[2] == "assistant")
    assert read_back(expand_turns(turns.limit(0))).count() == 0
