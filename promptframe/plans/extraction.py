"""Structured extraction jobs: prompts, replies parsed to typed fields, and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.backends import ExtractorChat, FieldsChat, FingerprintChat, backend_key
from promptframe.functions.replies import with_extraction
from promptframe.functions.templates import render_sql, sql_literal, template
from promptframe.operators.chains import Step, run_chain
from promptframe.operators.inference import generate
from promptframe.plans.reviews import CURRENT_REVIEWS_SQL
from promptframe.session import job_dir, materialize
from promptframe.sources.reviews import current_reviews
from promptframe.sources.tables import read_table, table_path
from promptframe.sources.versions import newest_version, read_version, write_version

# First extraction template: asks for the three facts as JSON text.
REVIEW_JSON_TEMPLATE = (
    "For the following text, extract the following information:\n\n"
    "gift: Was the item purchased as a gift for someone else? Answer True if yes, False if not or unknown.\n\n"
    "delivery_days: How many days did it take for the product to arrive? "
    "If this information is not found, output -1.\n\n"
    "price_value: Extract any sentences about the value or price,and output them as a comma separated Python list.\n\n"
    "Format the output as JSON with the following keys:\ngift\ndelivery_days\nprice_value\n\n"
    "Do not provide any additional reasoning, simply output the json as described\n\n"
    "text: {text}\n"
)

# Second extraction template: field descriptions, the review, then format instructions.
REVIEW_SCHEMA_TEMPLATE = (
    "For the following text, extract the following information:\n\n"
    "gift: Was the item purchased as a gift for someone else? Answer true if yes, false if not or unknown.\n\n"
    "delivery_days: How many days did it take for the productto arrive? "
    "If this information is not found, output -1.\n\n"
    "price_value: Extract any sentences about the value or price,and output them as a comma separated Python list.\n\n"
    "text: {text}\n\n{format_instructions}\n\n"
    "Do not supply any additional reasoning, simply print the JSON as instructed\n"
)

# The declared response fields, in order: (name, JSON type, description).
REVIEW_FIELDS = (
    ("gift", "boolean", "Was the item purchased as a gift for someone else? Answer true if yes, "
                        "false if not or unknown."),
    ("delivery_days", "integer", "How many days did it take for the product to arrive? "
                                 "If this information is not found, output -1."),
    ("price_value", "array of strings", "Extract any sentences about the value or price, and output them "
                                        "as a comma separated Python list."),
)


def format_instructions(fields=REVIEW_FIELDS) -> str:
    """Output instructions derived once from a field list."""
    keys = "\n".join(f"- {name} ({kind}): {desc}" for name, kind, desc in fields)
    return f"Reply with one JSON object in a json code fence and with nothing else. Give it exactly these keys:\n{keys}"


# For a caller's own fields: what each means is part of the instructions.
FIELDS_TEMPLATE = "Read this text:\n\n{text}\n\n{format_instructions}\n"


def extraction_template(fields=REVIEW_FIELDS):
    text = REVIEW_SCHEMA_TEMPLATE if fields is REVIEW_FIELDS else FIELDS_TEMPLATE
    return template(text).bind(format_instructions=format_instructions(fields))


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_reviews(read_table(spark, base, "reviews"), ("review",)).select("review_id", "review")


def extraction_prompts(spark: SparkSession, base: str) -> DataFrame:
    """The schema-driven extraction prompt for every current review (instructions built once)."""
    return _current(spark, base).select("review_id", extraction_template().render(text="review").alias("prompt"))


EXTRACTION_PROMPTS_SQL = "WITH " + CURRENT_REVIEWS_SQL + f"""
SELECT review_id, {render_sql(template(REVIEW_SCHEMA_TEMPLATE), text="review",
                              format_instructions=sql_literal(format_instructions()))} AS prompt
FROM current_reviews
"""


def review_json_raw(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Gift, delivery and price facts of every current review as unparsed JSON text."""
    chat = chat or FingerprintChat()
    steps = [Step.of("raw_json", REVIEW_JSON_TEMPLATE, prompt_column="prompt")]
    df = _current(spark, base).withColumnRenamed("review", "text")
    return run_chain(df, steps, chat, temperature=0.1).select("review_id", "prompt", "raw_json", "error")


REVIEW_JSON_RAW_SQL = "WITH " + CURRENT_REVIEWS_SQL + f"""
SELECT review_id, {render_sql(template(REVIEW_JSON_TEMPLATE), text="review")} AS prompt,
       md5({render_sql(template(REVIEW_JSON_TEMPLATE), text="review")}) AS raw_json, CAST(NULL AS VARCHAR) AS error
FROM current_reviews
"""


def parse_replies(replies: DataFrame, reply: str = "reply") -> DataFrame:
    """Adds ``gift, delivery_days, price_value, parse_error`` parsed from a reply column."""
    return with_extraction(replies, reply)


def extraction_replies(spark: SparkSession, base: str) -> DataFrame:
    r = read_table(spark, base, "model_replies").filter(F.col("task") == "extract")
    return parse_replies(r.select("reply_id", "review_id", "model", "reply"))


EXTRACTION_COLUMNS = ["reply_id", "review_id", "gift", "delivery_days", "price_value", "parse_error", "reply"]


def extraction_reply_parse(spark: SparkSession, base: str) -> DataFrame:
    """Stored extraction replies as typed fields; malformed replies are quarantined with their code."""
    parsed = extraction_replies(spark, base).select(*EXTRACTION_COLUMNS)
    root = job_dir(spark, "extraction_parse", table_path(base, "model_replies"))
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    out = spark.read.parquet(f"{root}/parsed")
    out.filter(F.col("parse_error").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return out


# Reference SQL for reply parsing (first fence or whole reply, strict object, typed fields).
PARSED_EXTRACTION_SQL = r"""
b AS (SELECT *, CASE WHEN regexp_matches(reply, '(?s)```[^\n`]*\n.*?```')
                     THEN regexp_extract(reply, '(?s)```[^\n`]*\n(.*?)```', 1) ELSE reply END AS body
      FROM model_replies WHERE task = 'extract'),
v AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                     AND regexp_matches(body, '^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*$') ELSE false END AS ok_json FROM b),
k AS (SELECT *,
        CASE WHEN ok_json THEN json_extract(body, '$.gift') IS NOT NULL
             AND json_extract(body, '$.delivery_days') IS NOT NULL
             AND json_extract(body, '$.price_value') IS NOT NULL END AS has_keys,
        CASE WHEN ok_json THEN json_type(body, '$.gift') END AS tg,
        CASE WHEN ok_json THEN json_type(body, '$.delivery_days') END AS td,
        CASE WHEN ok_json THEN json_type(body, '$.price_value') END AS tp
      FROM v),
t AS (SELECT *,
        CASE WHEN tg = 'BOOLEAN' THEN json_extract(body, '$.gift')::BOOLEAN
             WHEN tg = 'VARCHAR' AND lower(json_extract_string(body, '$.gift')) IN ('true', 'false')
               THEN lower(json_extract_string(body, '$.gift')) = 'true' END AS g,
        CASE WHEN td IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.delivery_days') AS INTEGER)
             WHEN td = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.delivery_days'), '[+-]?[0-9]+')
               THEN TRY_CAST(json_extract_string(body, '$.delivery_days') AS INTEGER) END AS d,
        CASE WHEN tp = 'VARCHAR' THEN [json_extract_string(body, '$.price_value')]
             WHEN tp = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$.price_value[*]'),
                                                          lambda e: json_type(e) = 'VARCHAR')), true)
               THEN list_transform(json_extract(body, '$.price_value[*]'), lambda e: json_extract_string(e, '$'))
        END AS p
      FROM k),
parsed AS (SELECT reply_id, review_id, model, reply,
        CASE WHEN NOT ok_json THEN 'invalid_json' WHEN NOT has_keys THEN 'missing_key'
             WHEN g IS NULL OR d IS NULL OR p IS NULL THEN 'bad_type' END AS parse_error, g, d, p
      FROM t)
"""

EXTRACTION_REPLY_PARSE_SQL = "WITH " + PARSED_EXTRACTION_SQL + r"""
SELECT reply_id, review_id,
       CASE WHEN parse_error IS NULL THEN g END AS gift,
       CASE WHEN parse_error IS NULL THEN d END AS delivery_days,
       CASE WHEN parse_error IS NULL THEN p END AS price_value,
       parse_error, reply
FROM parsed
"""


def extract_facts(df: DataFrame, text: str, chat, temperature: float = 1.0, fields=REVIEW_FIELDS) -> DataFrame:
    """Prompt, one model call and parse per row: adds a typed column per field, ``parse_error`` and ``reply``.

    ``fields`` holds ``(name, kind, description)``; see ``functions.replies.READERS`` for the kinds.
    """
    prompted = df.withColumn("prompt", extraction_template(fields).render(text=text))
    replied = generate(prompted, "prompt", "reply", chat, temperature=temperature)
    parsed = with_extraction(replied, "reply", fields)
    # Rows without text make no call and have nothing to parse.
    return parsed.withColumn("parse_error", F.when(F.col("prompt").isNotNull(), F.col("parse_error")))


def review_fact_extraction(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Typed gift, delivery and price facts from every current review; bad replies quarantined."""
    chat = chat or ExtractorChat()
    facts = extract_facts(_current(spark, base), "review", chat).select(
        "review_id", "gift", "delivery_days", "price_value", "parse_error", "reply")
    root = job_dir(spark, "review_facts", table_path(base, "reviews"))
    facts.write.mode("overwrite").parquet(f"{root}/facts")
    out = spark.read.parquet(f"{root}/facts")
    out.filter(F.col("parse_error").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return out


FACTS = ["gift", "delivery_days", "price_value", "parse_error"]


def review_fact_refresh(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Bring the table of review facts up to date, calling the model only where no valid reply is current.

    A stored reply counts when it is not older than the review's current revision; the
    newest one supplies the facts and is named by ``reply_id``. Replies that this job
    asked for are kept with the revision they belong to and used again by later runs.
    """
    chat = chat or ExtractorChat()
    root = job_dir(spark, "review_fact_refresh", table_path(base, "reviews"), table_path(base, "model_replies"), backend_key(chat))
    cur = materialize(current_reviews(read_table(spark, base, "reviews"), ("review",)).filter(F.col("review").isNotNull())
                      .withColumn("revision", F.coalesce(F.unix_micros("updated_at"), F.lit(0))))
    stored = read_table(spark, base, "model_replies").filter(F.col("task") == "extract").select("reply_id", "review_id", "created_at", "reply")
    valid = with_extraction(stored).filter(F.col("parse_error").isNull()).join(cur.select("review_id", "revision"), "review_id") \
        .filter(F.unix_micros("created_at") >= F.col("revision"))
    # At equal times the larger reply id counts.
    newest = F.max_by(F.struct("reply_id", *FACTS), F.struct("created_at", "reply_id")).alias("facts")
    facts = materialize(valid.groupBy("review_id").agg(newest).select("review_id", "facts.*"))
    todo = cur.join(facts, "review_id", "left_anti")
    version = newest_version(spark, f"{root}/replies")
    asked = None
    if version:
        asked = read_version(spark, f"{root}/replies", version).join(todo.select("review_id", "revision"), ["review_id", "revision"], "left_semi")
        todo = todo.join(asked.filter(F.col("parse_error").isNull()), ["review_id", "revision"], "left_anti")
        asked = asked.filter(F.col("parse_error").isNull())
    columns = ["review_id", "revision", *FACTS, "reply"]
    fresh = extract_facts(todo, "review", chat).select(*columns)
    asked = write_version(fresh if asked is None else asked.select(*columns).unionByName(fresh), f"{root}/replies", version + 1)
    merged = facts.unionByName(asked.select("review_id", F.lit(None).cast("long").alias("reply_id"), *FACTS))
    return write_version(merged.select("review_id", *FACTS, "reply_id"), f"{root}/facts", newest_version(spark, f"{root}/facts") + 1)


USE_FIELDS = (
    ("recommended", "boolean", "Would the writer recommend the product to others?"),
    ("days_used", "int", "For how many days was the product used? Give -1 if the text does not say."),
    ("defects", "array<string>", "Every defect that the text reports, in a few words each."),
)


def declared_field_extraction(spark: SparkSession, base: str, chat=None, fields=USE_FIELDS) -> DataFrame:
    """Any list of declared fields (name, type, description) as typed columns from every current review."""
    chat = chat or FieldsChat(fields)
    facts = extract_facts(_current(spark, base), "review", chat, fields=fields).select(
        "review_id", *[F.col("`" + name.replace("`", "``") + "`") for name, *_ in fields], "parse_error", "reply")
    root = job_dir(spark, "declared_fields", table_path(base, "reviews"), repr(fields), backend_key(chat))
    facts.write.mode("overwrite").parquet(f"{root}/facts")
    out = spark.read.parquet(f"{root}/facts")
    out.filter(F.col("parse_error").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return out


def brand_extraction_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Parsed review facts per brand: counts, gift share, mean delivery days and price remarks.

    Facts are grouped by a normalised brand key with partial aggregation before
    the shuffle, so a brand holding a large share of reviews costs one small
    partial row per task.
    """
    facts = extraction_replies(spark, base).filter(F.col("parse_error").isNull())
    cur = current_reviews(read_table(spark, base, "reviews"), ("brand",)).select("review_id", "brand")
    joined = facts.join(cur, "review_id", "inner")
    key = F.lower(F.regexp_replace(F.col("brand"), r"^\s+|\s+$", ""))
    return (joined.groupBy(key.alias("brand_key"))
                  .agg(F.count(F.lit(1)).alias("facts"),
                       F.avg(F.col("gift").cast("double")).alias("gift_share"),
                       F.avg(F.when(F.col("delivery_days") != -1, F.col("delivery_days"))).alias("avg_delivery_days"),
                       F.count_if(F.size("price_value") > 0).alias("with_price"))
                  .select("brand_key", "facts", "gift_share", F.col("avg_delivery_days").cast("double"),
                          F.col("with_price").cast("long")))


BRAND_EXTRACTION_ROLLUP_SQL = "WITH " + PARSED_EXTRACTION_SQL + "," + CURRENT_REVIEWS_SQL + r""",
f AS (SELECT parsed.*, lower(regexp_replace(c.brand, '^\s+|\s+$', '', 'g')) AS brand_key
      FROM parsed JOIN current_reviews c USING (review_id) WHERE parse_error IS NULL)
SELECT brand_key, count(*) AS facts, avg(CASE WHEN g THEN 1.0 ELSE 0.0 END)::DOUBLE AS gift_share,
       avg(d) FILTER (WHERE d <> -1)::DOUBLE AS avg_delivery_days,
       count(*) FILTER (WHERE len(p) > 0) AS with_price
FROM f GROUP BY brand_key
"""


def parse_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored extraction replies counted by model and parse outcome, with each model's share."""
    parsed = extraction_replies(spark, base)
    outcome = F.coalesce(F.col("parse_error"), F.lit("ok")).alias("outcome")
    per = parsed.groupBy("model", outcome).agg(F.count(F.lit(1)).alias("replies"))
    totals = parsed.groupBy("model").agg(F.count(F.lit(1)).alias("_total"))
    return (per.join(totals, "model")
               .select("model", "outcome", "replies", (F.col("replies") / F.col("_total")).cast("double").alias("share")))


PARSE_ERROR_SUMMARY_SQL = "WITH " + PARSED_EXTRACTION_SQL + r"""
SELECT model, coalesce(parse_error, 'ok') AS outcome, count(*) AS replies,
       count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM parsed GROUP BY model, coalesce(parse_error, 'ok')
"""
