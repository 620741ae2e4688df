"""Chat formatting with a compiled template.

A template is parsed into a syntax tree, constants are folded, and the tree
becomes one Python closure that renders a conversation together with the spans
of text a model should be trained on. The language has no attribute calls,
imports or loops other than the one over turns, so a template can only read
the turn it is given:

    {{ expression }}                          output of an expression
    {% for message in messages %}{% endfor %}
    {% if expression %}{% elif expression %}{% else %}{% endif %}
    {% generation %}{% endgeneration %}       marks training text

Expressions know strings, whole numbers, true and false, ``message.role``,
``message.text``, ``loop.index0``, ``loop.first``, ``loop.last``, the operators
``+ == != and or not`` and brackets. Text fields are escaped on output, so text
that looks like a control string cannot end or open a turn, and ``unescape``
restores it exactly.

Defined results: a null text or role is empty; turns are ordered by turn, role
and text with nulls first; repeated rows are turns of their own; an unknown
role renders like a user's turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.llm.common import map_by_id

# Control characters of the default template: turn start, role end, turn end, and the escape mark.
TURN, BODY, END, ESCAPE = "\x02", "\x1f", "\x03", "\x1b"
DEFAULT_TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role }}" + BODY
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    + "{% else %}{{ message.text }}{% endif %}" + END + "{% endfor %}"
)

_CODES = {ESCAPE: "0", TURN: "1", BODY: "2", END: "3"}
_ESCAPES = str.maketrans({c: ESCAPE + code for c, code in _CODES.items()})
_ESCAPED = re.compile(ESCAPE + "([0-3])")
_PLAIN = {code: c for c, code in _CODES.items()}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|(==|!=|\+|\(|\))|([A-Za-z_][\w.]*))")
_FIELDS = ("message.role", "message.text", "loop.index0", "loop.first", "loop.last")

Node = tuple[Any, ...]
Render = Callable[[dict[str, Any], list[str], list[tuple[int, int]]], None]


class TemplateError(ValueError):
    """The template is outside the language."""


def escape(text: str) -> str:
    return text.translate(_ESCAPES)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def _expression(source: str) -> Node:
    tokens: list[tuple[str, str]] = []
    at = 0
    while source[at:].strip():
        m = _TOKEN.match(source, at)
        if not m:
            raise TemplateError(f"cannot read expression {source.strip()!r}")
        kind = ("text", "number", "sign", "name")[m.lastindex - 1]
        tokens.append((kind, m[m.lastindex]))
        at = m.end()

    def take(*values: str) -> str | None:
        return tokens.pop(0)[1] if tokens and tokens[0][0] != "text" and tokens[0][1] in values else None

    def either() -> Node:
        left = both()
        while take("or"):
            left = ("or", left, both())
        return left

    def both() -> Node:
        left = inverse()
        while take("and"):
            left = ("and", left, inverse())
        return left

    def inverse() -> Node:
        return ("not", inverse()) if take("not") else comparison()

    def comparison() -> Node:
        left = joined()
        sign = take("==", "!=")
        return (sign, left, joined()) if sign else left

    def joined() -> Node:
        left = atom()
        while take("+"):
            left = ("+", left, atom())
        return left

    def atom() -> Node:
        if take("("):
            inner = either()
            if not take(")"):
                raise TemplateError("a bracket is not closed")
            return inner
        if not tokens:
            raise TemplateError("an expression ends too early")
        kind, value = tokens.pop(0)
        if kind == "text":
            return ("const", value[1:-1])
        if kind == "number":
            return ("const", int(value))
        if value in ("true", "false"):
            return ("const", value == "true")
        if value in _FIELDS:
            return ("field", value)
        raise TemplateError(f"unknown name {value!r}")

    tree = either()
    if tokens:
        raise TemplateError(f"unexpected {tokens[0][1]!r}")
    return tree


_BINARY: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if type(a) is type(b) else f"{a}{b}",
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def parse(template: str) -> list[Node]:
    """Syntax tree: ("text", s), ("out", e), ("for", body), ("if", [(e, body)...]), ("mark", body)."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for m in _TAG.finditer(template):
        pieces.append(("text", template[at:m.start()]))
        pieces.append(("out", m[1]) if m[1] is not None else ("tag", " ".join(m[2].split())))
        at = m.end()
    pieces.append(("text", template[at:]))
    pieces.reverse()

    def block(*ends: str) -> tuple[list[Node], str]:
        body: list[Node] = []
        while pieces:
            kind, value = pieces.pop()
            if kind == "text":
                body.append(("text", value))
            elif kind == "out":
                body.append(("out", _expression(value)))
            elif value.split(" ")[0] in ends:
                return body, value
            elif value == "for message in messages":
                body.append(("for", block("endfor")[0]))
            elif value == "generation":
                body.append(("mark", block("endgeneration")[0]))
            elif value.startswith("if "):
                arms, head = [], value[3:]
                while True:
                    inner, end = block("elif", "else", "endif")
                    arms.append((_expression(head), inner))
                    if end == "endif":
                        break
                    head = end[5:] if end.startswith("elif ") else "true"
                body.append(("if", arms))
            else:
                raise TemplateError(f"unexpected tag {value!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return body, ""

    return block()[0]


def _fold_expression(e: Node) -> Node:
    if e[0] in ("const", "field"):
        return e
    parts = [_fold_expression(x) for x in e[1:]]
    if all(p[0] == "const" for p in parts):
        values = [p[1] for p in parts]
        return ("const", not values[0] if e[0] == "not" else _BINARY[e[0]](*values))
    return (e[0], *parts)


def fold(body: list[Node]) -> list[Node]:
    """Constant expressions evaluated, dead branches dropped, neighbouring texts joined."""
    out: list[Node] = []

    def add(node: Node) -> None:
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + node[1])
        elif node != ("text", ""):
            out.append(node)

    for node in body:
        if node[0] == "out":
            e = _fold_expression(node[1])
            add(("text", str(e[1])) if e[0] == "const" else ("out", e))
        elif node[0] in ("for", "mark"):
            add((node[0], fold(node[1])))
        elif node[0] == "if":
            arms = []
            for test, inner in node[1]:
                test = _fold_expression(test)
                if test[0] != "const" or test[1]:
                    arms.append((test, fold(inner)))
                if test[0] == "const" and test[1]:
                    break
            if arms and arms[0][0][0] == "const":
                for inner in arms[0][1]:
                    add(inner)
            elif arms:
                add(("if", arms))
        else:
            add(node)
    return out


def _value(e: Node) -> Callable[[dict[str, Any]], Any]:
    if e[0] == "const":
        return lambda env, v=e[1]: v
    if e[0] == "field":
        return lambda env, name=e[1]: env[name]
    if e[0] == "not":
        inner = _value(e[1])
        return lambda env: not inner(env)
    left, right, join = _value(e[1]), _value(e[2]), _BINARY[e[0]]
    return lambda env: join(left(env), right(env))


def _closure(body: list[Node]) -> Render:
    steps: list[Render] = []
    for node in body:
        if node[0] == "text":
            steps.append(lambda env, out, marks, s=node[1]: out.append(s))
        elif node[0] == "out":
            steps.append(lambda env, out, marks, v=_value(node[1]): out.append(escape(str(v(env)))))
        elif node[0] == "mark":
            def marked(env, out, marks, inner=_closure(node[1])):
                first = len(out)
                inner(env, out, marks)
                marks.append((first, len(out)))
            steps.append(marked)
        elif node[0] == "if":
            def branch(env, out, marks, arms=[(_value(t), _closure(b)) for t, b in node[1]]):
                for test, inner in arms:
                    if test(env):
                        inner(env, out, marks)
                        return
            steps.append(branch)
        else:
            def loop(env, out, marks, inner=_closure(node[1])):
                turns = env["messages"]
                for i, (role, text) in enumerate(turns):
                    inner({"messages": [], "message.role": role, "message.text": text, "loop.index0": i,
                           "loop.first": i == 0, "loop.last": i == len(turns) - 1}, out, marks)
            steps.append(loop)

    def run(env, out, marks):
        for step in steps:
            step(env, out, marks)

    return run


def compile_template(template: str) -> Callable[[list[tuple[str, str]]], tuple[str, list[tuple[int, int]]]]:
    """A function from (role, text) turns to the formatted text and its training spans (start, end)."""
    render = _closure(fold(parse(template)))
    nothing = dict.fromkeys(_FIELDS, "")

    def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        out: list[str] = []
        marks: list[tuple[int, int]] = []
        render({**nothing, "messages": turns}, out, marks)
        at = [0]
        for piece in out:
            at.append(at[-1] + len(piece))
        return "".join(out), [(at[a], at[b]) for a, b in marks]

    return formatted


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns inside text made by the default template."""
    turns = [t.partition(BODY) for t in formatted.split(END)[:-1]]
    return [(unescape(role[1:]), unescape(text)) for role, _, text in turns]


def format_conversations(turns: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation of a (conv_id, turn, role, text) table.

    ``loss_spans`` are the code point ranges under the loss mask. One
    conversation is one output text, so its turns meet in one task; conversations
    are spread by their id.
    """
    compile_template(template)
    text = lambda name: F.coalesce(name, F.lit(""))
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make = compile_template(template)
        for rows in batches:
            made = [make([(t["role"], t["text"]) for t in turns]) for turns in rows["turns"]]
            yield pd.DataFrame({
                "conv_id": rows["conv_id"],
                "formatted": [m[0] for m in made],
                "loss_spans": [[{"start": a, "end": b} for a, b in m[1]] for m in made],
            })

    return map_by_id(grouped, render, "formatted string, loss_spans array<struct<start: long, end: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of turns and training text, read back from formatted conversations."""
    from hashlib import sha256

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for conv, text, spans in zip(rows["conv_id"], rows["formatted"], rows["loss_spans"]):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                out.append((conv, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"])

    return map_by_id(formatted, digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                        "formatted_chars long")
