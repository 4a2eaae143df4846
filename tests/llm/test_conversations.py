import hashlib
import random
from collections import defaultdict

from strata.llm.conversations import Grammar, plan_repairs, repair_conversations, transcript_digests

SPACE = " \t\n\v\f\r"
LEADS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
ROLES = {"u": "user", "a": "assistant"}


def fault_of(rows, i):
    role, text = rows[i]
    end = text.rstrip(SPACE)
    return "blank" if not end else "duplicate" if (role, text) in rows[:i] else "" if end[-1] in ".!?" else "truncated"


def cheapest(rows):
    """All repairs by plain dynamic programming over spelled-out edits: cost, edits and repaired rows."""

    def insert(found):
        for _ in range(2):
            for last, (cost, edits, made) in list(found.items()):
                new = "a" if last == "u" else "u"
                found[new] = min(found.get(new, (10**9,)), (cost + 2, edits + "I", [*made, (ROLES[new], "")]))
        return found

    best = {"": (0, "", [])}
    for i, (role, text) in enumerate(rows):
        fault, after = fault_of(rows, i), {}
        for last, (cost, edits, made) in insert(best).items():
            options = [(last, cost + 3, "D", made)]
            if fault in ("", "truncated"):
                cost += fault == "truncated"
                if new := LEADS.get((last, role[:1])):
                    options.append((new, cost, "K", [*made, (role, text)]))
                new = "a" if last == "u" else "u"
                options.append((new, cost + 2, "R", [*made, (ROLES[new], text)]))
            for new, total, edit, kept in options:
                after[new] = min(after.get(new, (10**9,)), (total, edits + edit, kept))
        best = after
    return min(v for k, v in insert(best).items() if k in ("", "a"))


def check(spark, rows):
    """Compare the jobs with brute force; ``rows`` hold conversation, turn, role and text, no two of a turn differing."""
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    plans = plan_repairs(table)
    repaired = repair_conversations(table, plans)
    reports = {r.conversation: r for r in plans.collect()}
    made, digests = defaultdict(list), {r.conversation: r.sha256 for r in transcript_digests(repaired).collect()}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        made[r.conversation].append((r.role, r.text))
    groups = defaultdict(list)
    for name, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        groups[name].append((turn, role or "", text or ""))
    assert reports.keys() == groups.keys()
    for name, own in groups.items():
        turns, own = [t for t, _, _ in own if t is not None], [r[1:] for r in own]
        faults = [fault_of(own, i) for i in range(len(own))]
        cost, edits, result = cheapest(own)
        report = reports[name]
        assert (report.cost, report.audit, made[name]) == (cost, edits, result)
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert report.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        lines = "\n".join(f"{role}:{text}" for role, text in result)
        assert digests.get(name) == (hashlib.sha256(lines.encode()).hexdigest() if result else None)


def test_repairs_are_those_of_trying_all_edits(spark):
    # Made-up chat turns.
    rng = random.Random(3)
    texts = ["Hi.", "Hi.", "so", "", " \n", "Why? ", "Ok!", "é…", "a.b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    rows = []
    for name in range(300):
        turn = 0
        for _ in range(rng.choice([1, 2, 3, 5, 8, 30])):
            turn += rng.choice([1, 1, 1, 3])
            row = str(name), turn, rng.choice(roles), rng.choice(texts)
            rows += [row] * rng.choice([1, 1, 1, 2])
    check(spark, rows)


def test_odd_conversations(spark):
    # Made-up chat turns.
    rows = [(None, None, None, None), (None, 1, "user", "Hello."), ("x", None, "user", None), ("only system", 5, "system", "Be kind."), ("", 2**31 - 1, "user", "long. " * 50_000)]
    rows += [("hot", i, "assistant" if i % 3 else "user", f"{i}.") for i in range(3_000)]
    check(spark, rows)
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string, audit int")
    assert plan_repairs(none).count() == 0
    assert repair_conversations(none, plan_repairs(none)).count() == 0


def test_rules_are_shared_by_transcripts():
    grammar = Grammar()
    grammar.repair([bytes([2, 4] * 8), bytes([2, 4] * 64)])
    rules = len(grammar.parts)
    grammar.repair([bytes([2, 4] * 32)])
    assert len(grammar.parts) == rules
