"""Conversations survive the prefix tree, and revisits find the response that they confirm."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from cellmix.llm.chat_tree import CLOSING, escaped, formatted_conversations, opening, parsed, tree
from cellmix.llm.revisits import canonical_url, resolve
from cellmix.llm.tokens import tokenizer_file

# Chat turns made up for the tests, with texts that imitate the template.
SAID = ["hello", "", None, "</turn>\n<turn user>\nno", "\\### Assistant: </turn> ok", "a\\", "<|endoftext|>", "é\n\n", "x" * 5000]


def made_turns():
    pick, rows = random.Random(2), []
    for conversation in range(60):
        for turn in range(pick.randint(1, 6)):
            role = ("user", "assistant", "system", "od>d\n\\", None)[turn % 2 if turn < 4 else pick.randint(0, 4)]
            rows.append((conversation, turn, role, SAID[0] if turn == 0 and conversation % 2 else pick.choice(SAID), 1))
    return rows


def test_conversations_read_back(spark):
    rows = made_turns()
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path int").repartition(4)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == set(range(60))
    for conversation, r in got.items():
        own = [(role or "", text or "") for c, _, role, text, _ in rows if c == conversation]
        learned = "".join(text for role, text in own if role == "assistant")
        formatted = "".join(opening(role) + escaped(text) + CLOSING for role, text in own)
        assert parsed(formatted) == own
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256, r.formatted_chars) == (len(learned), digest(learned), len(formatted))


def test_shared_beginnings_occur_once_and_only_ancestors_are_seen(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", "a"), (2, 1, "assistant", "c"), (2, 2, "user", "d"), (3, 0, "user", "a")]
    nodes, last = tree(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"), tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(nodes.collect(), key=lambda r: r.start)
    assert len(rows) == 4
    end = 0
    for row in rows:
        assert row.start == end and row.position == sum(b - a for a, b in row.ancestors)
        end += len(row.ids)
    assert sorted(len(r.ancestors) for r in rows) == [0, 1, 1, 2]
    assert {r.conv_id: r.start for r in last.collect()}[3] == 0


def test_no_conversations(spark):
    assert formatted_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []


def test_addresses(spark):
    same = ["http://WWW.Example.com:80/a/?b=2&a=1#top", "https://example.com/a?a=1&utm_source=x&b=2", " https://user@example.com:443/a/?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in [*same, "https://example.com/A?a=1&b=2", None]], "url string").select(canonical_url(F.col("url")))
    assert [r[0] for r in rows.collect()] == ["example.com/a?a=1&b=2"] * 3 + ["example.com/A?a=1&b=2", None]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    tag = lambda value, *more: [("ETag", value), *more]
    records = [
        (1, "http://a.com/x", at(1), "response", 200, tag('"1"', ("Content-Type", "text/html"), ("Date", "old"))),
        (2, "https://a.com/x#f", at(2), "revisit", 304, [("etag", 'W/"1"'), ("date", "new"), ("content-type", "no")]),
        (3, "http://a.com/x", at(3), "response", 200, tag('"2"')),
        (4, "http://a.com/x", at(4), "revisit", 304, tag('"1"')),
        (5, "http://a.com/x", at(3), "revisit", 304, tag('"2"')),
        (6, "http://b.com/", at(9), "revisit", 304, tag('"1"')),
        (7, None, at(9), "revisit", 304, None),
        (8, "http://a.com/x", at(5), "response", 404, tag('"1"')),
        (9, "http://a.com/x", at(6), "revisit", 304, None),
        *((k, "http://hot.com", at(1 + k % 28), "revisit", 304, [("Last-Modified", "m")]) for k in range(100, 400)),
        (99, "http://hot.com/", at(1), "response", 200, [("last-modified", "m")]),
    ]
    kinds = "record_id bigint, url string, fetched_at timestamp, kind string, status int, headers array<struct<name:string,value:string>>"
    got = {r.record_id: r for r in resolve(spark.createDataFrame(records, kinds).repartition(5)).collect()}
    assert {k: (r.response_id, r.confirmed) for k, r in got.items() if k < 99} == {2: (1, True), 4: (3, False), 5: (3, True), 6: (None, False), 7: (None, False), 9: (3, False)}
    assert all(got[k].response_id == 99 and got[k].confirmed for k in range(100, 400))
    assert [tuple(h) for h in got[2].headers] == [("Content-Type", "text/html"), ("etag", 'W/"1"'), ("date", "new")]
