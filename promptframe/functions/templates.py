"""Prompt templates compiled to Spark column expressions.

A template is text with ``{name}`` slots; ``{{`` and ``}}`` stand for literal
braces. Rendering builds one ``concat`` of literal segments and columns, so it runs
inside whole-stage codegen, propagates nulls (a null value gives a null prompt)
and never rescans an inserted value for slots. Constants can be bound first and
row values later (``bind``), which is how a catalogue or format instructions are
folded into a template once per plan instead of once per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\{\{|\}\}|\{([A-Za-z_][A-Za-z0-9_]*)\}|\{|\}")


class TemplateError(ValueError):
    """A template is malformed or a slot has no value."""


@dataclass(frozen=True)
class _Slot:
    name: str


@dataclass(frozen=True)
class Template:
    """A parsed template: a tuple of literal strings and slots."""

    parts: tuple

    @staticmethod
    def parse(text: str) -> "Template":
        parts: list = []
        buf: list[str] = []
        pos = 0
        for m in _TOKEN.finditer(text):
            buf.append(text[pos:m.start()])
            tok = m.group(0)
            if tok == "{{":
                buf.append("{")
            elif tok == "}}":
                buf.append("}")
            elif m.group(1):
                parts.append("".join(buf))
                buf = []
                parts.append(_Slot(m.group(1)))
            else:
                raise TemplateError(f"unbalanced brace at {m.start()} in template {text[:60]!r}")
            pos = m.end()
        buf.append(text[pos:])
        parts.append("".join(buf))
        return Template(tuple(p for p in parts if p != ""))

    @property
    def variables(self) -> list[str]:
        seen: list[str] = []
        for p in self.parts:
            if isinstance(p, _Slot) and p.name not in seen:
                seen.append(p.name)
        return seen

    def bind(self, **constants: str) -> "Template":
        """Fill some slots with constant text now; the others stay slots."""
        out: list = []
        for p in self.parts:
            if isinstance(p, _Slot) and p.name in constants:
                out.append(str(constants[p.name]))
            else:
                out.append(p)
        merged: list = []
        for p in out:
            if merged and isinstance(p, str) and isinstance(merged[-1], str):
                merged[-1] = merged[-1] + p
            else:
                merged.append(p)
        return Template(tuple(merged))

    def render(self, **bindings) -> Column:
        """The prompt as a column; each binding is a column name or a Column."""
        missing = [v for v in self.variables if v not in bindings]
        if missing:
            raise TemplateError(f"template slot(s) without a value: {missing}")
        cols: list[Column] = []
        for p in self.parts:
            if isinstance(p, _Slot):
                b = bindings[p.name]
                cols.append(F.col(b) if isinstance(b, str) else b)
            else:
                cols.append(F.lit(p))
        if not cols:
            return F.lit("")
        return F.concat(*cols) if len(cols) > 1 else cols[0].cast("string")

    def format(self, **values: str) -> str | None:
        """Python-side rendering with the same rules, for state functions."""
        missing = [v for v in self.variables if v not in values]
        if missing:
            raise TemplateError(f"template slot(s) without a value: {missing}")
        out: list[str] = []
        for p in self.parts:
            if isinstance(p, _Slot):
                v = values[p.name]
                if v is None:
                    return None
                out.append(v)
            else:
                out.append(p)
        return "".join(out)

    def text(self) -> str:
        """The template text with no slots left; raises if one remains."""
        if self.variables:
            raise TemplateError(f"template slot(s) without a value: {self.variables}")
        return "".join(self.parts)


def template(text: str) -> Template:
    return Template.parse(text)


def sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def render_sql(t: Template, **exprs: str) -> str:
    """The template as a SQL ``||`` expression over the given SQL expressions (null-propagating)."""
    pieces = []
    for p in t.parts:
        pieces.append(f"({exprs[p.name]})" if isinstance(p, _Slot) else sql_literal(p))
    return "(" + " || ".join(pieces) + ")" if pieces else "''"
