import hashlib

import pytest

from lumbung.llm.chat import TURNS, Text, TemplateError, compiled, escape, fold, format_chats, parse, read_back, turns, unescape

# Made-up texts full of control strings, some of them already marked.
STRANGE = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<<|end|>", "<|end", "", "[INST][INST]\n", "<|turn|>user<|text|>x<|end|>\n", "a\\b"]


@pytest.mark.parametrize("text", STRANGE)
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "</s>" not in escape(text) and "<|end|>" not in escape(text)


def test_constants_fold_into_text():
    assert fold(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% else %}d{% endif %}")) == (Text("abCd"),)


def test_loops_choices_and_masks():
    render = compiled(
        "{% for m in messages %}{% if loop.first and not loop.last %}>{% elif m.role != 'x' %}-{% endif %}"
        "{% generation %}{{ m.text }}{% endgeneration %};{% endfor %}"
    )
    assert render([{"role": "a", "text": "hi"}, {"role": "x", "text": "yo"}]) == (">hi;yo;", [(1, 3), (4, 6)])


@pytest.mark.parametrize("template", ["{% for x %}", "{% if a %}", "{{ a.b( }}", "{{ __import__('os') }}", "{{ a | eval }}", "{% end %}"])
def test_bad_templates_are_refused(template):
    with pytest.raises(TemplateError):
        parse(template)


def test_conversations_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(STRANGE)]
    rows += [(2, None, None, None), (2, 1, "assistant", "é\U0001f600"), (2, 1, "assistant", "é\U0001f600"), (None, 0, "sys\ntem", "x")]
    table = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, messages string")
    chats = format_chats(table, TURNS)
    assert {r["conv_id"]: turns(r["text"]) for r in chats.collect()} == {
        1: [(r[2], r[3]) for r in rows[:8]], 2: [("", ""), *[("assistant", "é\U0001f600")] * 2], None: [("sys\ntem", "x")],
    }
    found = {r["conv_id"]: r for r in read_back(chats).collect()}
    loss = "".join(STRANGE[1::2])
    assert found[1]["loss_chars"] == len(loss) and found[1]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert found[2]["loss_chars"] == 4 and found[2]["n_turns"] == 3
    assert read_back(format_chats(table.limit(0), TURNS)).count() == 0
