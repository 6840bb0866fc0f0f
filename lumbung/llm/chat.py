"""Chat templates: compiled to Python closures that render conversations and loss masks.

A template holds text, `{{ expression }}`, `{% for x in y %}`, `{% if %}` with `elif` and
`else`, and `{% generation %}` around what a model should learn to write. Expressions know
strings, numbers, names, fields (`message.role`), `==`, `!=`, `+`, `and`, `or`, `not` and
filters. There are no calls and no attributes of Python objects, so a template can read
nothing but what it is given.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that steer chat models; none may pass from a text into the markup as it is.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_BEFORE_REST = "(?=\\\\*(?:{}))"
_STARTS = {c[0]: "|".join(re.escape(x[1:]) for x in CONTROLS if x[0] == c[0]) for c in CONTROLS}
_PLAIN = re.compile("|".join(re.escape(c) + _BEFORE_REST.format(rest) for c, rest in _STARTS.items()))
_MARKED = re.compile("|".join(re.escape(c) + r"\\" + _BEFORE_REST.format(rest) for c, rest in _STARTS.items()))


def escape(text: str) -> str:
    """Puts a backslash after the first character of every control string, marked or not."""
    return _PLAIN.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Undoes `escape`."""
    return _MARKED.sub(lambda found: found[0][0], text)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda x: escape(str(x)), "trim": lambda x: str(x).strip(), "upper": lambda x: str(x).upper(), "lower": lambda x: str(x).lower(),
}

TURNS = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)


class TemplateError(ValueError):
    """The template breaks the grammar."""


# Syntax tree. Statements: Text, Show, Loop, Choice, Learn. Expressions: Value, Name, Field, Apply.
@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Show:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: Any
    body: tuple
    other: tuple


@dataclass(frozen=True)
class Learn:
    body: tuple


@dataclass(frozen=True)
class Value:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    base: Any
    key: str


@dataclass(frozen=True)
class Apply:
    function: str
    inputs: tuple


FUNCTIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
    "+": lambda a, b: a + b if isinstance(a, (int, float)) and isinstance(b, (int, float)) else f"{a}{b}",
} | {f"|{name}": function for name, function in FILTERS.items()}

_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|(\w+)|(==|!=|[+|.()]))")
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            if not (found := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found)
            at = found.end()

    def peek(self) -> str:
        return self.tokens[0][0].strip() if self.tokens else ""

    def take(self, wanted: str = "") -> re.Match:
        if not self.tokens or wanted and self.peek() != wanted:
            raise TemplateError(f"expected {wanted or 'more'}, found {self.peek() or 'the end'}")
        return self.tokens.pop(0)

    def whole(self):
        tree = self.level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.peek()}")
        return tree

    def level(self, depth: int):
        if depth == len(_LEVELS):
            return self.single()
        tree = self.level(depth + 1)
        while self.peek() in _LEVELS[depth]:
            sign = self.take()[0].strip()
            tree = Apply(sign, (tree, self.level(depth + 1)))
        return tree

    def single(self):
        if self.peek() == "not":
            self.take()
            return Apply("not", (self.level(2),))
        if self.peek() == "(":
            self.take()
            tree = self.level(0)
            self.take(")")
        else:
            string, number, word, sign = self.take().groups()
            if sign:
                raise TemplateError(f"unexpected {sign}")
            if string:
                tree = Value(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), string[1:-1]))
            else:
                constants = {"true": True, "false": False, "none": None}
                tree = Value(int(number)) if number else Value(constants[word]) if word in constants else Name(word)
        while self.peek() in (".", "|") and self.peek():
            sign, word = self.take()[0].strip(), self.take()[3]
            if sign == "|" and word not in FILTERS or not word:
                raise TemplateError(f"no filter or field {word}")
            tree = Field(tree, word) if sign == "." else Apply(f"|{word}", (tree,))
        return tree


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL)
    body, closing = _statements(iter(parts), ())
    return body


def _statements(parts: Iterator[str], ends: tuple[str, ...]) -> tuple[tuple, str]:
    """Statements up to one of the tags `ends`, and that tag."""
    out = []
    for part in parts:
        if part.startswith("{{"):
            out.append(Show(_Expression(part[2:-2]).whole()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return tuple(out), f"{word} {rest}".strip()
            if word == "for" and (found := re.fullmatch(r"(\w+) in (.+)", rest.strip())):
                out.append(Loop(found[1], _Expression(found[2]).whole(), _statements(parts, ("endfor",))[0]))
            elif word == "if":
                out.append(_choice(parts, rest))
            elif word == "generation":
                out.append(Learn(_statements(parts, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected tag {part}")
        elif part:
            out.append(Text(part))
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return tuple(out), ""


def _choice(parts: Iterator[str], test: str) -> Choice:
    body, tag = _statements(parts, ("elif", "else", "endif"))
    other: tuple = ()
    if tag.startswith("elif"):
        other = (_choice(parts, tag[4:]),)
    elif tag == "else":
        other, _ = _statements(parts, ("endif",))
    return Choice(_Expression(test).whole(), body, other)


def fold(node):
    """The same tree with constant expressions worked out, dead branches gone and texts joined."""
    if isinstance(node, tuple):
        out: list = []
        for part in map(fold, node):
            for x in part if isinstance(part, tuple) else (part,):
                if isinstance(x, Text) and out and isinstance(out[-1], Text):
                    out[-1] = Text(out[-1].text + x.text)
                else:
                    out.append(x)
        return tuple(out)
    if isinstance(node, Apply):
        inputs = tuple(map(fold, node.inputs))
        if all(isinstance(x, Value) for x in inputs):
            return Value(FUNCTIONS[node.function](*(x.value for x in inputs)))
        return Apply(node.function, inputs)
    if isinstance(node, Field):
        return replace(node, base=fold(node.base))
    if isinstance(node, Show):
        value = fold(node.value)
        return Text(_shown(value.value)) if isinstance(value, Value) else Show(value)
    if isinstance(node, Choice):
        test, body, other = fold(node.test), fold(node.body), fold(node.other)
        return (body if test.value else other) if isinstance(test, Value) else Choice(test, body, other)
    if isinstance(node, Loop):
        return replace(node, items=fold(node.items), body=fold(node.body))
    return Learn(fold(node.body)) if isinstance(node, Learn) else node


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


def _evaluator(node) -> Callable[[dict], Any]:
    """A closure from the names in scope to the value of an expression."""
    if isinstance(node, Value):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    if isinstance(node, Field):
        base = _evaluator(node.base)
        return lambda scope: found.get(node.key) if isinstance(found := base(scope), dict) else None
    function, inputs = FUNCTIONS[node.function], [_evaluator(x) for x in node.inputs]
    return lambda scope: function(*(x(scope) for x in inputs))


def _writer(node) -> Callable[[dict, Callable[[str], None], list], None]:
    """A closure that writes a statement; `marks` gets True and False where learning starts and ends."""
    if isinstance(node, tuple):
        steps = [_writer(x) for x in node]

        def write_all(scope, write, mark):
            for step in steps:
                step(scope, write, mark)

        return write_all
    if isinstance(node, Text):
        return lambda scope, write, mark: write(node.text)
    if isinstance(node, Show):
        value = _evaluator(node.value)
        return lambda scope, write, mark: write(_shown(value(scope)))
    if isinstance(node, Learn):
        inner = _writer(node.body)

        def write_learned(scope, write, mark):
            mark(True)
            inner(scope, write, mark)
            mark(False)

        return write_learned
    if isinstance(node, Choice):
        test, body, other = _evaluator(node.test), _writer(node.body), _writer(node.other)
        return lambda scope, write, mark: (body if test(scope) else other)(scope, write, mark)
    items, body = _evaluator(node.items), _writer(node.body)

    def write_loop(scope, write, mark):
        found = list(items(scope) or ())
        for i, item in enumerate(found):
            loop = {"index": i + 1, "first": i == 0, "last": i == len(found) - 1}
            body(scope | {node.name: item, "loop": loop}, write, mark)

    return write_loop


@lru_cache(maxsize=32)
def compiled(template: str) -> Callable[[Iterable[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to the formatted text and the spans that count for the loss."""
    writer = _writer(fold(parse(template)))

    def render(messages: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
        parts, spans, size = [], [], 0

        def write(text: str) -> None:
            nonlocal size
            parts.append(text)
            size += len(text)

        def mark(begins: bool) -> None:
            if begins:
                spans.append((size, size))
            else:
                spans[-1] = (spans[-1][0], size)

        writer({"messages": messages}, write, mark)
        return "".join(parts), spans

    return render


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_chats(rows: DataFrame, template: str) -> DataFrame:
    """`conv_id, text, learned` for each conversation of `rows` (`conv_id, turn, role, text`).

    `learned` holds the spans (in characters, end exclusive) that count for the loss.
    Turns go by number, a missing number first and ties by role and text; repeated rows are
    turns of their own. Null roles and texts are empty. Rows without `conv_id` form one
    conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("messages"))

    def render(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts, spans = zip(*map(compiled(template), part.column("messages").to_pylist()))
                learned = [[{"start": a, "end": b} for a, b in each] for each in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts, pa.string()), pa.array(learned, SPANS)], ["conv_id", "text", "learned"]
                )

    return chats.mapInArrow(render, "conv_id long, text string, learned array<struct<start: long, end: long>>")


_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation that `TURNS` formatted."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def read_back(chats: DataFrame) -> DataFrame:
    """What formatted conversations (by `TURNS`) say: turns, learned text, and their digests."""

    def read(batches):
        for batch in batches:
            rows = []
            for text, learned in zip(batch.column("text").to_pylist(), batch.column("learned").to_pylist()):
                said = turns(text)
                loss = "".join(unescape(text[span["start"] : span["end"]]) for span in learned)
                whole = "".join(f"{role}\n{words}\n" for role, words in said)
                rows.append((len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, zip(*rows))], ["conv_id", *names])

    return chats.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
