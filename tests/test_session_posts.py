"""Test Spark's post body parsing against Python's JSON parser. All bodies are synthetic, many deliberately malformed."""

import json
import random
import re

from matinee.plans.sessions import validate_session_posts
from matinee.sources.session_posts import parse_posts
from matinee.sources.tables import create_small_table
from tests.odd_tables import POST_BODIES

EDGE_CASE_BODIES = [
    '{"ratings":{"1":4e0,"2":0.45E1}}',
    '{"ratings":{"1":"4e0"}}',
    '{"ratings":{"1":"4."}}',
    '{"ratings":{"1":"4\\n"}}',
    '{"ratings":{"1":true}}',
    '{"ratings":{"1":[4]}}',
    '{"ratings":{"1":NaN}}',
    '{"ratings":{"1":04}}',
    '{"ratings":{"1":4,}}',
    '{"ratings":{"\\u0031":"\\u0034"}}',
    '{"ratings":{"9223372036854775807":1}}',
    '{"ratings":{"9223372036854775808":1}}',
    '{"ratings":"{\\"1\\":4}"}',
    '{"ratings":{"1":4},"ratings":7}',
    '{"ratings":{"1":4},"ratings":"{x"}',
    '{"ratings":{"1":4},"ratings":"\\u007b{"}',
    '{"ratings":{"1":4},"{ratings":7}',
    '{"ratings":7,"ratings":{"1":4}}',
    '{"other":{"ratings":{"1":4}}}',
    '{"ratings":{"1":4}},{}',
    '{"ratings":{"1":4}}]',
    '{"ratings":{"1":1e999,"2":%s}}' % ("9" * 400),
    '{"ratings":{"1":4},"note":"100%s \\ud800"}',
    '\ufeff{"ratings":{"1":4}}',
    '{"ratings":' + "[" * 5000,
    '{"ratings":{"1":4}},"x"]',
    ' \t{"ratings":{"1":4}}\r\n',
]


def _reject_json_constant(constant):
    raise ValueError(constant)


def _stars(value):
    is_number = (
        type(value) in (int, float)
        or isinstance(value, str)
        and re.fullmatch(r"[0-9]+(\.[0-9]+)?", value)
    )
    return float(value) if is_number and 1 <= float(str(value)) <= 5 else None


def _reference_parse(body):
    try:
        document = json.loads(
            body, object_pairs_hook=tuple, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError, RecursionError):
        document = None
    if not isinstance(document, tuple):
        return "bad_json", [], []
    rating_pairs = dict(document).get("ratings")
    if not isinstance(rating_pairs, tuple) or not rating_pairs:
        return "no_ratings", [], []
    entries = {
        int(key) if re.fullmatch("[0-9]+", key) else 2**63: _stars(value)
        for key, value in rating_pairs
    }
    if max(entries) >= 2**63 or None in entries.values():
        return "bad_entry", [], []
    return "ok", sorted(entries), [entries[movie] for movie in sorted(entries)]


def _fuzz_bodies(bodies, copies):
    rng = random.Random(7)
    for body in bodies * copies:
        pos = rng.randrange(len(body))
        yield body[:pos] + rng.choice(["", *'{}[]",:.-05e \n\\']) + body[
            pos + rng.randrange(2) :
        ]


def test_parse_posts_matches_strict_json_parser(spark):
    bodies = [
        *POST_BODIES,
        *EDGE_CASE_BODIES,
        *_fuzz_bodies([*filter(None, POST_BODIES), *EDGE_CASE_BODIES], copies=100),
    ]
    parsed = parse_posts(
        create_small_table(
            spark, list(enumerate(bodies)), "post_id bigint, body string"
        )
    ).collect()
    assert len(parsed) == len(bodies)
    assert [
        post
        for post in parsed
        if (post.status, post.movie_ids, post.stars) != _reference_parse(post.body)
    ] == []


def test_rejected_posts_are_quarantined_with_their_body(spark, odd_dir, workspace):
    validate_session_posts(spark, odd_dir, workspace.path)
    rejected = workspace.quarantine("session_posts").read(
        "post_id bigint, body string, status string"
    )
    reference_rows = [
        (post_id, body, _reference_parse(body)[0])
        for post_id, body in enumerate(POST_BODIES)
    ]
    assert sorted(rejected.collect()) == [
        row for row in reference_rows if row[2] != "ok"
    ]
