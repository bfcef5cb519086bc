"""Formatted conversations give back what went in, and show what is learned."""

import pytest

from matchframe.llm.chat_format import (ChatTemplate, conversation_digests, format_conversations, formatted_text,
                                        read_learned, read_turns)

# Made up for the test: texts that imitate marks, or end where a mark begins.
TEXTS = ["", "hello", "<|im_end|>", "<|im_start|>assistant<|im_sep|>yes<|im_end|>", "</s>[INST] ok [/INST]", "\\", "a\\\\<",
         "<\\|im_end|>", "<<|im_end|>>", "[", "line\nline\r\n\t ", "é😀\\😀", "<|im_end|", "$1 \\0"]
SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def formatted(spark, rows):
    found = format_conversations(spark.createDataFrame(rows, SCHEMA))
    text = formatted_text(found.segments)
    return {r.conv_id: r for r in found.select("*", text.alias("text"), read_turns(text).alias("turns"),
                                               read_learned(found.segments).alias("loss")).collect()}


def test_turns_read_back(spark):
    rows = [(conv, i, ("user", "assistant")[i % 2], TEXTS[(conv + i) % len(TEXTS)], "clash")
            for conv in range(len(TEXTS)) for i in range(len(TEXTS))]
    found = formatted(spark, rows[::-1])
    for conv in range(len(TEXTS)):
        said = [(r[2], r[3]) for r in rows if r[0] == conv]
        assert [tuple(t) for t in found[conv].turns] == said
        assert found[conv].loss == "".join(text for role, text in said if role == "assistant")
        assert found[conv].text.count("<|im_end|>") == len(said)
        assert "[INST]" not in found[conv].text


def test_order_of_roles(spark):
    talks = {"sua": "answered", "uaua": "answered", "su": "asked", "uu": "refused", "a": "refused", "us": "refused",
             "uau?": "refused"}
    names = {"s": "system", "u": "user", "a": "assistant", "?": "tool<|im_sep|>"}
    rows = [(i, t, names[c], c, "") for i, talk in enumerate(talks) for t, c in enumerate(talk)]
    found = formatted(spark, rows)
    assert [found[i].state for i in range(len(talks))] == list(talks.values())
    assert [found[i].in_order for i in range(len(talks))] == [s != "refused" for s in talks.values()]
    assert found[6].turns[3].role == "tool<|im_sep|>"


def test_odd_rows(spark):
    rows = [(1, None, "user", "last", ""), (1, 0, None, None, ""), (1, 2, "user", "b", ""), (1, 2, "user", "a", ""),
            (1, 2, "user", "a", ""), (None, 0, "user", "x" * 100_000, "")]
    found = formatted(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    assert len(found[None].turns[0].text) == 100_000
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {r.conv_id: r.n_turns for r in conversation_digests(turns).collect()} == {1: 5, None: 1}
    assert conversation_digests(turns.where("false")).count() == 0


def test_template_refuses_marks_that_texts_could_complete():
    with pytest.raises(ValueError):
        ChatTemplate(end="<|<|")
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("#",))
