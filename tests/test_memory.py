"""Memory policies on a hand-written conversation and against a brute-force replay."""

from promptframe.functions.text import count_tokens_py
from promptframe.operators import memory as mem
from promptframe.operators.memory_state import line
from promptframe.sources.chat_log import message_log
from promptframe.sources.tables import read_table

# A made-up conversation for the test.
FIXTURE = [(1, 0, "user", "a b"), (1, 1, "assistant", "c"), (1, 2, "user", "d e f"), (1, 3, "assistant", "g h")]
LINES = ["Human: a b", "AI: c", "Human: d e f", "AI: g h"]


def log_of(spark, rows):
    return spark.createDataFrame([(c, t, r, x, None) for c, t, r, x in rows],
                                 "conv_id long, turn long, role string, text string, sent_at timestamp")


def one(df, **filters):
    rows = [r for r in df.collect() if all(r[k] == v for k, v in filters.items())]
    assert len(rows) == 1
    return rows[0]


def test_fixture_policies(spark):
    log = log_of(spark, FIXTURE)
    assert one(mem.buffer_final(log))["history"] == "\n".join(LINES)
    w = mem.window_final(log, [0, 1, 2])
    assert one(w, k=2)["history"] == "\n".join(LINES)
    assert one(w, k=1)["history"] == "\n".join(LINES[2:])
    assert one(w, k=0)["history"] == ""
    assert one(mem.tokens_final(log, 8))["history"] == "\n".join(LINES)
    assert one(mem.tokens_final(log, 5))["history"] == "\n".join(LINES[2:])
    assert one(mem.tokens_final(log, 4))["history"] == "\n".join(LINES[3:])
    assert one(mem.tokens_final(log, 1))["history"] == ""
    s = one(mem.summary_split(log, 5))
    assert (s["kept_history"], s["evicted_lines"], s["evicted"]) == ("\n".join(LINES[2:]), "\n".join(LINES[:2]), 2)


def test_pending_and_system_rows(spark):
    # Made-up turns for the test: a system row, a null reply and a pending user turn.
    rows = [(2, 0, "system", "be brief"), (2, 1, "user", "hi"), (2, 2, "assistant", None), (2, 3, "user", "bye")]
    log = log_of(spark, rows)
    b = one(mem.buffer_final(log))
    assert (b["history"], b["messages"], b["pending_input"]) == ("System: be brief\nHuman: hi\nAI: ", 3, "bye")
    t = one(mem.tokens_final(log, 0))
    assert t["history"] == "System: be brief\nAI: " and t["kept"] == 1


def brute(rows, policy, param):
    """Reference: replay one conversation's log by hand."""
    msgs = sorted(rows, key=lambda r: r[1])
    if msgs and msgs[-1][2] == "user":
        msgs = msgs[:-1]
    system = [line("system", m[3]) for m in msgs if m[2] == "system"]
    body = [m for m in msgs if m[2] != "system"]
    if policy == "window":
        users = [m[1] for m in body if m[2] == "user"]
        if param == 0:
            body = []
        elif len(users) >= param:
            body = [m for m in body if m[1] >= users[-param]]
    elif policy == "tokens":
        kept, total = [], 0
        for m in reversed(body):
            n = count_tokens_py(m[3])
            if total + n > param:
                break
            kept.insert(0, m)
            total += n
        body = kept
    return "\n".join(system + [line(m[2], m[3]) for m in body])


def test_against_brute_force(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "chat_messages")
    log = message_log(raw)
    rows = [tuple(r) for r in log.select("conv_id", "turn", "role", "text").collect()]
    by_conv = {}
    for r in rows:
        by_conv.setdefault(r[0], []).append(r)
    win = {(r["conv_id"], r["k"]): r["history"] for r in mem.window_final(log, [1, 2, 3]).collect()}
    tok = {r["conv_id"]: r["history"] for r in mem.tokens_final(log, 50).collect()}
    tok7 = {r["conv_id"]: r["history"] for r in mem.tokens_final(log, 7).collect()}
    for conv, msgs in by_conv.items():
        for k in (1, 2, 3):
            assert win[(conv, k)] == brute(msgs, "window", k), (conv, k)
        assert tok[conv] == brute(msgs, "tokens", 50), conv
        assert tok7[conv] == brute(msgs, "tokens", 7), conv


def test_results_survive_repartitioning(spark, data_root):
    log = message_log(read_table(spark, f"{data_root}/sf0.001", "chat_messages"))
    a = sorted(tuple(r) for r in mem.tokens_final(log, 50).collect())
    b = sorted(tuple(r) for r in mem.tokens_final(log.repartition(13, "turn"), 50).collect())
    assert a == b


def test_two_level_running_sum_spans_blocks(spark, data_root):
    from pyspark.sql import functions as F

    log = message_log(read_table(spark, f"{data_root}/odd", "chat_messages")).withColumn("n", F.length("text"))
    got = {(r["conv_id"], r["turn"]): r["s"]
           for r in mem.running_sum(log, "conv_id", "turn", F.coalesce("n", F.lit(0)), "s", block=2).collect()}
    excl = {(r["conv_id"], r["turn"]): r["s"]
            for r in mem.running_sum(log, "conv_id", "turn", F.coalesce("n", F.lit(0)), "s", inclusive=False,
                                     block=3).collect()}
    rows = sorted((r["conv_id"], r["turn"], r["n"] or 0) for r in log.collect())
    total, prev = {}, None
    for c, t, n in rows:
        if c != prev:
            acc, prev = 0, c
        assert excl[(c, t)] == acc
        acc += n
        assert got[(c, t)] == acc
        total[c] = acc


def test_tokens_per_turn_against_brute_force(spark, data_root):
    log = message_log(read_table(spark, f"{data_root}/odd", "chat_messages"))
    rows = sorted(tuple(r) for r in log.select("conv_id", "turn", "role", "text").collect())
    for limit in (0, 7):
        got = {(r["conv_id"], r["turn"]): (r["history"], r["kept_tokens"])
               for r in mem.tokens_per_turn(log, limit).collect()}
        want = {}
        for c, t, role, text in rows:
            if role != "user":
                continue
            conv = [r for r in rows if r[0] == c]
            system = [line("system", r[3]) for r in conv if r[2] == "system"]
            earlier = [r for r in conv if r[2] != "system" and r[1] < t]
            kept, total = [], 0
            for r in reversed(earlier):
                n = count_tokens_py(r[3])
                if total + n > limit:
                    break
                kept.insert(0, r)
                total += n
            want[(c, t)] = ("\n".join(system + [line(r[2], r[3]) for r in kept]), total)
        assert got == want, limit


def test_progressive_summary_keeps_what_the_split_keeps(spark, data_root):
    from promptframe.backends import FingerprintChat
    from promptframe.plans.memory import summary_progressive

    log = message_log(read_table(spark, f"{data_root}/odd", "chat_messages"))
    split = {r["conv_id"]: (r["kept_history"], r["evicted"]) for r in mem.summary_split(log, 25).collect()}
    prog = {r["conv_id"]: (r["kept_history"], r["calls"], r["summary"])
            for r in summary_progressive(log, FingerprintChat(), 25).collect()}
    assert split.keys() == prog.keys()
    for conv, (kept, evicted) in split.items():
        assert prog[conv][0] == kept
        assert (prog[conv][1] == 0) == (evicted == 0)
        assert (prog[conv][2] == "") == (evicted == 0)


def test_token_quantiles_within_one_percent_rank(spark, data_root):
    from promptframe.plans.memory import chat_log, message_token_quantiles

    base = f"{data_root}/sf0.01"
    tokens = {}
    for r in chat_log(spark, base).select("role", "text").collect():
        tokens.setdefault(r["role"], []).append(count_tokens_py(r["text"]))
    for r in message_token_quantiles(spark, base).collect():
        values = sorted(tokens[r["role"]])
        n = len(values)
        assert r["messages"] == n and r["max_tokens"] == values[-1]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["role"], q, got)


class Moody:
    """Fails every prompt that holds ``marker``."""

    def __init__(self, marker):
        self.marker = marker

    def generate(self, prompt, max_tokens=None, temperature=None):
        if self.marker in prompt:
            raise RuntimeError("no")
        return f"<{len(prompt)}>"


def test_failed_summary_loses_no_text():
    from promptframe.operators.memory_state import SummaryBuffer

    memory = SummaryBuffer(1)
    memory.summarise(["Human: bad"], Moody("bad"))
    assert memory.error and memory.unsummarised == ["Human: bad"] and "bad" in memory.history()
    memory.summarise(["AI: more"], Moody("nothing"))
    assert (memory.error, memory.unsummarised, memory.calls) == (None, [], 2) and memory.summary


def test_replay_policies_by_hand():
    from promptframe.operators.memory_state import ReplayMemory

    def history(policy, size):
        memory = ReplayMemory(policy, size, Moody("never"))
        memory.add_system("s")
        for question, reply in [("a b", "c"), ("d e f", "g h"), ("i", "j k")]:
            memory.add(question, reply)
        return memory.history().split("\n")

    lines = ["System: s", "Human: a b", "AI: c", "Human: d e f", "AI: g h", "Human: i", "AI: j k"]
    assert history("buffer", None) == lines
    assert history("window", 1) == lines[:1] + lines[-2:]
    assert history("window", 0) == lines[:1]
    assert history("tokens", 5) == lines[:1] + lines[-3:]
    summary = history("summary", 5)
    assert summary[1].startswith("System: <") and summary[2:] == lines[-3:]


def test_replay_job_runs_every_policy(spark, data_root):
    from promptframe.plans.memory import conversation_replay, conversation_reply

    base = f"{data_root}/sf0.001"
    users = read_table(spark, base, "chat_messages").where("role = 'user'").select("conv_id", "turn").distinct().count()
    for policy in ("buffer", "tokens", "summary"):
        rows = conversation_replay(spark, base, policy=policy).collect()
        assert len(rows) == users and all(r.reply and not r.error for r in rows)
    seeded = conversation_reply(spark, base, seeded=True)
    assert seeded.where("history like '%System: %'").count() > 0
