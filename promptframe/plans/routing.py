"""Routed answering jobs: catalogue, router prompts, decisions, dispatch and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.backends import RouterChat
from promptframe.functions.templates import render_sql, template
from promptframe.operators.inference import generate
from promptframe.operators.routing import catalogue, decide, dispatch
from promptframe.sources.tables import read_table

# Router instructions; {destinations} takes the route catalogue and {input} the question.
# Doubled braces stand for the literal braces of the JSON example.
ROUTER_TEMPLATE = (
    "Given a raw text input to a language model select the model prompt best suited for the input. "
    "You will be given the names of the available prompts and a description of what the prompt is best "
    "suited for. You may also revise the original input if you think that revisingit will ultimately lead "
    "to a better response from the language model.\n\n"
    "<< FORMATTING >>\n"
    "Return a markdown code snippet with a JSON object formatted to look like:\n"
    "```json\n"
    "{{\n"
    '    "destination": string \\ name of the prompt to use or "DEFAULT"\n'
    '    "next_inputs": string \\ a potentially modified version of the original input\n'
    "}}\n"
    "```\n\n"
    'REMEMBER: "destination" MUST be one of the candidate prompt names specified below OR it can be '
    '"DEFAULT" if the input is notwell suited for any of the candidate prompts.\n'
    'REMEMBER: "next_inputs" can just be the original input if you don\'t think any modifications are needed.\n\n'
    "Only output the json as directed an no further commentary.\n\n"
    "<< CANDIDATE PROMPTS >>\n"
    "{destinations}\n\n"
    "<< INPUT >>\n"
    "{input}\n\n"
    "<< OUTPUT (remember to include the ```json)>>"
)


def routes_of(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "routes")


def route_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The routes as one ordered catalogue text of ``name: description`` lines."""
    return catalogue(routes_of(spark, base))


ROUTE_CATALOG_SQL = """
SELECT string_agg(name || ': ' || description, chr(10) ORDER BY position) AS catalogue, count(*) AS route_count
FROM routes
"""


def router_template(routes: DataFrame):
    """The router template with the catalogue bound as a constant (computed once per plan)."""
    return template(ROUTER_TEMPLATE).bind(destinations=catalogue(routes).first()["catalogue"] or "")


def router_prompts(spark: SparkSession, base: str) -> DataFrame:
    """The router prompt for every question: instructions, catalogue and the question."""
    t = router_template(routes_of(spark, base))
    return read_table(spark, base, "questions").select("query_id", t.render(input="query").alias("prompt"))


_CATALOGUE_SQL = "(SELECT string_agg(name || ': ' || description, chr(10) ORDER BY position) FROM routes)"

ROUTER_PROMPTS_SQL = f"""
SELECT query_id, {render_sql(template(ROUTER_TEMPLATE), destinations=_CATALOGUE_SQL, input="query")} AS prompt
FROM questions
"""


def _route_replies(spark: SparkSession, base: str) -> DataFrame:
    replies = read_table(spark, base, "model_replies").filter(F.col("task") == "route")
    questions = read_table(spark, base, "questions").select("query_id", "query")
    return replies.select("reply_id", "query_id", "reply").join(questions, "query_id", "left")


def router_reply_parse(spark: SparkSession, base: str) -> DataFrame:
    """Destination and rewritten input of every stored router reply; broken decisions go default."""
    d = decide(_route_replies(spark, base), routes_of(spark, base))
    return d.select("reply_id", "query_id", "destination", "route_status", "next_input")


# Reference SQL for router decisions (first fence or whole reply, strict object, exact names).
DECISIONS_SQL = r"""
rr AS (SELECT r.reply_id, r.query_id, r.reply, q.query FROM model_replies r
       LEFT JOIN (SELECT DISTINCT ON (query_id) query_id, query FROM questions) q USING (query_id)
       WHERE r.task = 'route'),
b AS (SELECT *, CASE WHEN regexp_matches(reply, '(?s)```[^\n`]*\n.*?```')
                     THEN regexp_extract(reply, '(?s)```[^\n`]*\n(.*?)```', 1) ELSE reply END AS body FROM rr),
v AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                     AND regexp_matches(body, '^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*$') ELSE false END AS ok_json FROM b),
v2 AS (SELECT *, CASE WHEN ok_json THEN coalesce(json_type(body, '$.destination') = 'VARCHAR', false)
                      ELSE false END AS parsed FROM v),
d AS (SELECT *, CASE WHEN parsed THEN regexp_replace(json_extract_string(body, '$.destination'),
                               '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') END AS dest,
             CASE WHEN parsed AND json_type(body, '$.next_inputs') = 'VARCHAR'
                  THEN json_extract_string(body, '$.next_inputs') END AS nxt FROM v2),
decisions AS (
  SELECT d.reply_id, d.query_id, d.query,
         CASE WHEN NOT d.parsed THEN 'unparsed' WHEN rt.name IS NOT NULL THEN 'matched'
              WHEN d.dest = 'DEFAULT' THEN 'default' ELSE 'unknown' END AS route_status,
         CASE WHEN d.parsed AND rt.name IS NOT NULL THEN rt.name END AS destination,
         CASE WHEN d.parsed AND d.nxt IS NOT NULL THEN d.nxt ELSE d.query END AS next_input,
         rt.prompt_template
  FROM d LEFT JOIN routes rt ON d.parsed AND rt.name = d.dest)
"""

ROUTER_REPLY_PARSE_SQL = "WITH " + DECISIONS_SQL + """
SELECT reply_id, query_id, destination, route_status, next_input FROM decisions
"""


def route_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Final prompt of each routed request: the chosen route's template, or the input itself."""
    routes = routes_of(spark, base)
    d = dispatch(decide(_route_replies(spark, base), routes), routes)
    return d.select("reply_id", "query_id", F.col("destination").alias("route_name"), "route_status", "prompt")


ROUTE_DISPATCH_SQL = "WITH " + DECISIONS_SQL + r""",
t AS (SELECT *, CASE WHEN route_status = 'matched' THEN
        list_transform(string_split(replace(replace(replace(prompt_template, '{{', chr(1)), '}}', chr(2)),
                                            '{input}', chr(3)), chr(3)),
                       lambda piece: replace(replace(piece, chr(1), '{'), chr(2), '}')) END AS pieces
      FROM decisions)
SELECT reply_id, query_id, destination AS route_name, route_status,
       CASE WHEN next_input IS NULL THEN NULL
            WHEN route_status = 'matched' THEN list_reduce(pieces, lambda acc, piece: acc || next_input || piece)
            ELSE next_input END AS prompt
FROM t
"""


def route_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored router decisions counted by status and destination, with rewrites and shares."""
    d = decide(_route_replies(spark, base), routes_of(spark, base))
    per = d.groupBy("route_status", "destination").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(~F.col("next_input").eqNullSafe(F.col("query")) | F.col("query").isNull()).alias("rewritten"))
    total = F.sum("decisions").over(Window.partitionBy())
    return per.select("route_status", "destination", "decisions", F.col("rewritten").cast("long"),
                      (F.col("decisions") / total).cast("double").alias("share"))


ROUTE_STATUS_SUMMARY_SQL = "WITH " + DECISIONS_SQL + """
SELECT route_status, destination, count(*) AS decisions,
       count(*) FILTER (WHERE query IS NULL OR next_input IS DISTINCT FROM query) AS rewritten,
       count(*) / sum(count(*)) OVER () AS share
FROM decisions GROUP BY route_status, destination
"""


def classify(questions: DataFrame, routes: DataFrame, chat) -> DataFrame:
    """One router call per non-null question: ``query_id, query, reply, error`` plus the decision."""
    t = router_template(routes)
    q = questions.filter(F.col("query").isNotNull()).select("query_id", "query")
    replied = generate(q.withColumn("router_prompt", t.render(input="query")), "router_prompt", "reply", chat,
                       temperature=0.0)
    return decide(replied, routes)


def route_classification(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Ask the model which route suits each question and read its decision."""
    routes = routes_of(spark, base)
    chat = chat or RouterChat(tuple(r[0] for r in routes.orderBy("position").select("name").collect()))
    d = classify(read_table(spark, base, "questions"), routes, chat)
    return d.select("query_id", "destination", "route_status", "next_input", "reply")


def subject_routed_answers(spark: SparkSession, base: str, chat=None) -> DataFrame:
    """Answer every question through the route the model picks, or the pass-through default."""
    routes = routes_of(spark, base)
    chat = chat or RouterChat(tuple(r[0] for r in routes.orderBy("position").select("name").collect()))
    d = classify(read_table(spark, base, "questions"), routes, chat).withColumnRenamed("error", "router_error")
    d = dispatch(d, routes)
    ok = F.col("router_error").isNull()
    d = (d.withColumn("prompt", F.when(ok, F.col("prompt")))
          .withColumn("route_status", F.when(ok, F.col("route_status")))
          .withColumn("destination", F.when(ok, F.col("destination"))))
    out = generate(d, "prompt", "answer", chat, temperature=0.0)
    return out.select("query_id", "route_status", F.col("destination").alias("route_name"), "prompt", "answer",
                      F.coalesce("router_error", "error").alias("error"))
