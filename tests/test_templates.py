import pytest

from promptframe.functions.templates import TemplateError, render_sql, template


def render_one(spark, text, value, **extra):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(template(text).render(x="x", **extra).alias("p")).first()["p"]


def test_fixture_cases(spark):
    assert render_one(spark, "{x}-{x}", "a") == "a-a"
    assert render_one(spark, "{{x}} {x}", "a") == "{x} a"
    assert render_one(spark, "100% {x}", "{y}") == "100% {y}"
    assert render_one(spark, "hi {x}", None) is None


def test_missing_slot_fails_before_running():
    with pytest.raises(TemplateError):
        template("hi {z}").render(x="x")


def test_bind_keeps_literal_braces_and_never_rescans(spark):
    t = template("{{json}} {cat} <{input}>").bind(cat="a {input} b")
    assert t.variables == ["input"]
    df = spark.createDataFrame([("{cat}",)], "q string")
    assert df.select(t.render(input="q")).first()[0] == "{json} a {input} b <{cat}>"


def test_python_and_sql_rendering_agree(spark):
    import duckdb

    text = "A {x}\n  {{lit}} '{y}' 100%"
    t = template(text)
    row = spark.createDataFrame([("1", "it's")], "x string, y string").select(t.render(x="x", y="y")).first()[0]
    assert row == t.format(x="1", y="it's")
    sql = render_sql(t, x="'1'", y="'it''s'")
    assert duckdb.sql(f"SELECT {sql}").fetchall()[0][0] == row


def test_whitespace_is_kept(spark):
    assert render_one(spark, "  {x}\n", " a ") == "   a \n"
    assert render_one(spark, "{x}", "") == ""
