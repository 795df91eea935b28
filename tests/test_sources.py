"""Tests for parsing captured responses into posts. All payloads, including malformed ones, are synthetic."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from html import unescape

import pytest

from postlake.sources import jobs
from postlake.sources.attempts import classify_attempts
from postlake.sources.bluesky import bluesky_posts, filter_posts_by_language
from postlake.sources.captures import read_captures
from postlake.sources.conform import conform_posts
from postlake.sources.drift import profile_fields
from postlake.sources.reddit import reddit_posts
from postlake.sources.x_cards import extract_card_posts, extract_cards
from postlake.sources.x_html import has_card, parse_cards
from postlake.sources.x_search import (
    find_fallback_id_collisions,
    compute_scroll_yield,
    search_posts,
)
from postlake.tables import read_table
from tests import brute_force
from tests.captures import bluesky_response, reddit_response, x_card, x_page
from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    post,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)


def make_responses(spark, source, *payloads):
    rows = [
        {"extraction_name": f"e{n}", "source": source, "payload": text}
        for n, text in enumerate(payloads)
    ]
    return table(spark, "responses", rows + rows)


def test_reddit_field_fallbacks_and_positions(spark):
    payload = reddit_response(
        {"id": " "},
        None,
        {
            "id": " a ",
            "title": " T ",
            "selftext": "\xa0",
            "permalink": " /r/a ",
            "author": " Bia ",
        },
        {"id": None, "title": "no id"},
        {"id": "a", "url": " u ", "author": "", "subreddit": "", "over_18": None},
        {"id": 7, "author": None, "selftext": " s "},
    )
    posts = reddit_posts(
        make_responses(
            spark, "reddit", payload, payload[:-5], '{"data": null}', "[]", None
        )
    )
    fields = [
        "pos",
        "post_id",
        "author",
        "author_username",
        "text",
        "title",
        "url",
        "subreddit",
        "nsfw",
    ]
    assert collect_sorted_tuples(posts, *fields) == [
        (1, "a", " Bia ", " Bia ", "T", "T", "https://www.reddit.com/r/a", None, None),
        (2, "a", "", None, "", None, " u ", None, False),
        (3, "7", "desconhecido", None, "s", None, "", None, None),
    ]


def test_bluesky_urls_authors_and_timestamps(spark):
    indexed_at = {"indexedAt": "2026-01-05T01:00Z"}
    payload = bluesky_response(
        {
            "uri": " at://d/c/k/more ",
            "author": {"handle": " h ", "displayName": " "},
            "record": {"createdAt": ""},
        }
        | indexed_at,
        {
            "uri": "at://a/b",
            "author": None,
            "record": {"createdAt": "ontem", "text": " t "},
        }
        | indexed_at,
        {"uri": ""},
        {"uri": "https://a.example/b/c", "record": [], "cid": " c "},
    )
    posts = bluesky_posts(make_responses(spark, "bluesky", payload))
    assert collect_sorted_tuples(
        posts,
        "pos",
        "url",
        "author",
        "author_username",
        "created_at",
        "text",
        "content_id",
    ) == [
        (1, "https://bsky.app/profile/d/post/k", "h", "h", at(hours=1), "", None),
        (2, "at://a/b", "desconhecido", None, None, "t", None),
        (3, "https://a.example/b/c", "desconhecido", None, None, "", "c"),
    ]


def test_filters_posts_by_language_tag(spark):
    tags = [
        ["en", "PT-br", "pt"],
        ["ptx", " pt", "pt\n"],
        "pt",
        None,
        [],
        [None, 1, ["pt"], "Pt"],
    ]
    payload = bluesky_response(
        *({"uri": "u", "record": {"langs": langs}} for langs in tags)
    )
    assert collect_sorted_tuples(
        filter_posts_by_language(make_responses(spark, "bluesky", payload)),
        "pos",
        "lang",
    ) == [(1, "PT-br"), (6, "Pt")]


def test_field_profile_counts_every_object_as_an_item(spark):
    payload = bluesky_response(
        {},
        {"author": {"handle": None}, "Uri": 1.5},
        {"author": "a", "Uri": 2},
        {},
        "no item",
    )
    assert collect_sorted_tuples(
        profile_fields(make_responses(spark, "bluesky", payload)),
        "field",
        "json_type",
        "occurrences",
        "share",
    ) == [
        ("Uri", "number", 2, 0.5),
        ("author", "object", 1, 0.25),
        ("author", "string", 1, 0.25),
        ("author.handle", "null", 1, 0.25),
    ]


def test_extracts_post_from_x_page(spark):
    pages = make_responses(
        spark, "x", x_card(1001, "Debate   hoje<br>&agrave; noite", "1,2&nbsp;mil")
    )
    expected = post(
        post_id="1001",
        author="Ana Exemplo",
        author_username="ana_ex",
        created_at=datetime(2026, 4, 1, 12, tzinfo=UTC),
        text="Debate hoje à noite",
        url="https://x.com/ana_ex/status/1001",
        num_comments=12,
        num_replies=12,
        num_reposts=0,
        num_likes=1200,
    )
    assert collect_dicts(
        extract_card_posts(extract_cards(pages)).select(*expected)
    ) == [expected]


def test_parser_ignores_comments_scripts_and_ads():
    page = f"<!-- {x_card(1)} --><script>'{x_card(2)}'</script><article data-testid='promo'>a</article>"
    assert parse_cards(page) == []
    assert not has_card(page)
    assert has_card(page + "<ARTICLE data-testid=tweet>")


def test_element_text_is_split_at_line_boundaries():
    text = " a <b>b</b><p>c<p> <br/>d</div>"
    assert (
        parse_cards(x_card(1, f"<div>{text}e\n f<script>g</script><img alt=h>"))[0][0]
        == "a b\nc\nd\ne\nf"
    )


def test_quoted_card_is_parsed_and_fields_use_first_match():
    quoted = x_card(2, "inner")
    outer = f"<article data-testid=tweet><time>now</time><a href=/home>.</a>{quoted}<p data-testid=tweetText>late"
    assert [card[:4] for card in parse_cards(outer)] == [
        ("inner", "Ana Exemplo\n@ana_ex", None, "/ana_ex/status/2"),
        (
            "inner",
            "Ana Exemplo\n@ana_ex",
            "2026-04-01T12:00:00.000Z",
            "/ana_ex/status/2",
        ),
    ]


def test_attributes_are_unescaped_with_html_attribute_rules_before_matching():
    link = "&#x2F;a&#47;status&sol;12?x=1&copy=2&region=br&amp;y=&eacute&z=&lt"
    (card,) = parse_cards(f'<article data-testid="tw&#101;et"><a href="{link}">')
    assert card[3] == "/a/status/12?x=1&copy=2&region=br&y=é&z=<"


def test_self_closing_tags_apply_only_inside_svg():
    assert len(parse_cards(x_card(1, "<svg><title /><style/></svg>") + x_card(2))) == 2
    assert len(parse_cards(f"<script src='a' />{x_card(1)}</SCRIPT >{x_card(2)}")) == 1


def test_unlabeled_button_does_not_use_label_of_later_button():
    later_button = (
        "<button data-testid=retweet><span data-testid=n>9</span></button></article>"
    )
    assert parse_cards(x_card(1).replace("</article>", later_button))[0][4:] == (
        "12",
        None,
        "1",
    )


def test_count_overflowing_bigint_is_null(spark):
    payload = reddit_response(
        *(
            {"id": "a", "score": score}
            for score in (2**63 - 1, float(2**63), float(-(2**63)))
        )
    )
    scores = collect_sorted_tuples(
        reddit_posts(make_responses(spark, "reddit", payload)), "pos", "score"
    )
    assert scores == [(1, 2**63 - 1), (2, None), (3, -(2**63))]


def test_response_with_very_large_string_is_valid(spark):
    responses = make_responses(
        spark, "reddit", reddit_response({"id": "a", "selftext": "x" * 21_000_000})
    )
    assert collect_sorted_tuples(classify_attempts(responses), "outcome") == [("ok",)]


def test_unparseable_card_does_not_affect_other_cards(spark):
    unparseable_card = x_card(2, f"&#{'9' * 5000};")
    cards = extract_cards(
        make_responses(spark, "x", x_card(1) + unparseable_card + x_card(3))
    )
    assert collect_sorted_tuples(cards, "card_pos", "href") == [
        (0, "/ana_ex/status/1"),
        (2, "/ana_ex/status/3"),
    ]


def test_parser_handles_malformed_and_truncated_markup():
    assert (
        parse_cards(x_card(1, "1 < 2 </b><![if x]><?y?><!--><i title='>'>&lt;3</i>"))[
            0
        ][0]
        == "1 < 2 <3"
    )
    for truncated in ("<a href=", "<!-- ", "<script>", '<a b="', "<a " * 50_000):
        assert (
            parse_cards(
                f"<article data-testid=tweet><p data-testid=tweetText>cut{truncated}"
            )[0][0]
            == "cut"
        )


def parse_cards_with_regex(page):
    """Extract each card's fields with regexes that rely on the regular markup of the sample pages."""

    def extract_first_match(pattern, card):
        match = re.search(pattern, card, re.DOTALL)
        if match:
            lines = unescape(
                re.sub("<[^>]*>", "", re.sub(r"</?(br|div|p)\b[^>]*>", "\n", match[1]))
            ).split("\n")
            return "\n".join(line.strip() for line in lines if line.strip())

    patterns = [
        '"tweetText">(.*?)</div>',
        '"User-Name">((?:<div>.*?</div>)*?)</div>',
        'datetime="(.*?)"',
    ]
    patterns += ['href="([^"]*/status/[^"]*)"']
    patterns += [
        f'"{name}">(?:(?!</button>).)*?data-testid="n">(.*?)</button>'
        for name in ("reply", "retweet", "like")
    ]
    visible_html = re.sub("<!--.*?-->|<script>.*?</script>", "", page, flags=re.DOTALL)
    cards = re.findall(
        """<article[^>]*data-testid=["']tweet["'].*?</article>""",
        visible_html,
        re.DOTALL,
    )
    return [
        [extract_first_match(pattern, card) for pattern in patterns] for card in cards
    ]


def test_sample_page_cards_match_regex_reference(spark, any_data_dir):
    expected = {
        (
            page["extraction_name"],
            page["scroll_round"],
            card_pos,
            page["keyword"],
            page["collected_at"],
            *card,
        )
        for page in read_stored_rows(any_data_dir, "responses")
        if page["source"] == "x" and page["payload"]
        for card_pos, card in enumerate(parse_cards_with_regex(page["payload"]))
    }
    assert_same_rows(
        collect_sorted_tuples(jobs.x_page_cards(spark, any_data_dir)), expected
    )


def test_card_authors_urls_and_fallback_ids(spark):
    cards = [
        {"user_raw": " Ana \n @@ana\n1 h", "href": "/status/x/status/55/photo/1"},
        {
            "user_raw": "Ana\n",
            "href": "https://a.example/status/",
            "text_raw": " oi \xa0 gente ",
        },
        {"user_raw": "\n@bia", "href": "", "text_raw": "🔥" * 40},
        {},
        {"text_raw": "\u3000"},
        {"text_raw": None},
    ]
    posts = extract_card_posts(table(spark, "x_cards", cards))
    assert collect_sorted_tuples(
        posts, "card_pos", "post_id", "author", "author_username", "url"
    ) == [
        (1, "55", "Ana", "ana", "https://x.com/status/x/status/55/photo/1"),
        (2, "desconhecido-oi gente", "Ana", "", "https://a.example/status/"),
        (3, "bia-" + "🔥" * 30, "desconhecido", "bia", ""),
        (4, "desconhecido-oi", "desconhecido", None, ""),
    ]


def test_scroll_results_match_brute_force_simulation(spark):
    rng = random.Random(5)
    searches = {
        f"s{search}": [
            (scroll_round, card_pos, str(rng.randrange(14)), rng.randrange(99))
            for scroll_round in rng.sample(range(22), rng.randint(1, 7))
            for card_pos in range(rng.randint(1, 3))
        ]
        for search in range(60)
    }
    rows = [
        {
            "extraction_name": name,
            "scroll_round": scroll_round,
            "card_pos": card_pos,
            "href": f"/status/{post_id}",
            "like_raw": str(likes),
        }
        for name, search_cards in searches.items()
        for scroll_round, card_pos, post_id, likes in search_cards
    ]
    cards = table(spark, "x_cards", rows + rows[::3])
    expected_posts = [
        (name, pos, *card)
        for name in searches
        for pos, card in enumerate(brute_force.simulate_scroll(searches[name], 5), 1)
    ]
    posts = collect_sorted_tuples(
        search_posts(cards, limit=5), "extraction_name", "pos", "post_id", "num_likes"
    )
    assert_same_rows(
        posts,
        [
            (name, pos, post_id, likes)
            for name, pos, _, _, post_id, likes in expected_posts
        ],
    )

    uncapped_counts = Counter(
        card[0]
        for search_cards in searches.values()
        for card in brute_force.simulate_scroll(search_cards, 99)
    )
    for row in collect_dicts(compute_scroll_yield(cards, limit=5)):
        assert row["kept"] == sum(
            card[2] == row["scroll_round"] for card in expected_posts
        )
        assert row["kept"] + row["over_limit"] == uncapped_counts[row["scroll_round"]]
        assert row["cards"] == sum(
            row[name]
            for name in ("textless", "repeats", "kept", "after_stall", "over_limit")
        )


def test_detects_fallback_id_collisions(spark):
    prefix = "a" * 30
    suffixes = [("s1", "x"), ("s1", "X"), ("s1", "x"), ("s2", "y")]
    cards = [
        {"extraction_name": search, "text_raw": prefix + suffix}
        for search, suffix in suffixes
    ]
    cards += [
        {"text_raw": text, "href": "/status/1"}
        for text in ("numbered", "numbered and edited")
    ]
    assert collect_sorted_tuples(
        find_fallback_id_collisions(table(spark, "x_cards", cards))
    ) == [(f"desconhecido-{prefix}", 3, 4, 2, 1)]


def test_classifies_attempt_outcomes(spark):
    captures = [
        {
            "extraction_name": "empty answer",
            "source": "reddit",
            "payload": '{"data": null}',
        },
        {"extraction_name": "array", "source": "bluesky", "payload": "[]"},
        {"extraction_name": "no payload", "source": "bluesky"},
        {"extraction_name": "login wall", "payload": "<html></html>"},
        {"extraction_name": "login wall", "scroll_round": 1, "payload": x_page(1)},
        {"extraction_name": "textless", "payload": x_card(1, "")},
        {"extraction_name": "late error", "payload": x_page(1)},
        {"extraction_name": "late error", "scroll_round": 3, "error_message": "second"},
        {"extraction_name": "late error", "scroll_round": 2, "error_message": ""},
        {"extraction_name": "never opened", "scroll_round": 1, "payload": x_page(1)},
    ]
    classified = classify_attempts(table(spark, "responses", captures + captures))
    assert collect_sorted_tuples(
        classified, "extraction_name", "outcome", "error_message", "rounds"
    ) == [
        ("array", "bad_payload", None, 1),
        ("empty answer", "ok", None, 1),
        ("late error", "fetch_error", "", 3),
        ("login wall", "no_cards", None, 2),
        ("no payload", "bad_payload", None, 1),
        ("textless", "ok", None, 1),
    ]


def is_json_object(payload):
    try:
        return isinstance(json.loads(payload or ""), dict)
    except ValueError:
        return False


def test_sample_capture_triage_matches_reference(spark, any_data_dir):
    attempts = defaultdict(dict)
    for capture in read_stored_rows(any_data_dir, "responses"):
        attempts[capture["extraction_name"]][capture["scroll_round"]] = capture
    expected = []
    for name, captures in attempts.items():
        if first_capture := captures.get(0):
            errors = [
                row["error_message"]
                for _, row in sorted(captures.items())
                if row["error_message"] is not None
            ]
            if first_capture["source"] == "x":
                payload_status = (
                    "ok"
                    if parse_cards_with_regex(first_capture["payload"] or "")
                    else "no_cards"
                )
            elif first_capture["source"] in ("reddit", "bluesky"):
                payload_status = (
                    "ok" if is_json_object(first_capture["payload"]) else "bad_payload"
                )
            else:
                payload_status = "ok"
            outcome = ("fetch_error", errors[0]) if errors else (payload_status, None)
            expected.append(
                (
                    name,
                    first_capture["job_id"],
                    first_capture["source"],
                    first_capture["keyword"],
                    *outcome,
                    len(captures),
                )
            )
    assert_same_rows(
        collect_sorted_tuples(jobs.response_triage(spark, any_data_dir)), expected
    )


def test_reads_captures_from_json_lines(spark, folder):
    captures = make_responses(spark, "x", x_page(1), None)
    captures.write.json(f"{folder}/saved")
    assert collect_sorted_tuples(
        read_captures(spark, f"{folder}/saved", "json")
    ) == collect_sorted_tuples(captures)


def test_conform_posts_validates_required_columns_and_adds_optional_ones(spark):
    minimal_df = table(spark, "lake_posts", [{}]).select(
        "url", "text", "post_id", "source", "author", "created_at", "collected_at"
    )
    assert collect_dicts(conform_posts(minimal_df)) == [post()]
    with pytest.raises(ValueError, match="created_at, url"):
        conform_posts(minimal_df.drop("url", "created_at"))


def test_conform_posts_is_idempotent(spark, any_data_dir):
    conformed = conform_posts(read_table(spark, any_data_dir, "fetched_posts"))
    assert collect_sorted_tuples(conform_posts(conformed)) == collect_sorted_tuples(
        conformed
    )


def test_oversized_or_deeply_nested_field_does_not_drop_posts(spark):
    payload = reddit_response({"id": "a", "score": "?"}, {"id": "b", "score": 2})
    extreme_values = {"long": "9" * 1100, "deep": "[" * 1100 + "]" * 1100}
    rows = [
        {"extraction_name": name, "payload": payload.replace('"?"', value)}
        for name, value in extreme_values.items()
    ]
    responses = table(spark, "responses", [row | {"source": "reddit"} for row in rows])
    assert (
        collect_sorted_tuples(classify_attempts(responses), "outcome") == [("ok",)] * 2
    )
    assert (
        collect_sorted_tuples(reddit_posts(responses), "post_id", "score")
        == [("a", None)] * 2 + [("b", 2)] * 2
    )


def test_numeric_character_reference_allows_any_number_of_leading_zeros():
    padded_ref = f"&#{'0' * 5000}65;"
    (card,) = parse_cards(x_card(f"1?{padded_ref}", padded_ref))
    assert {"A", "/ana_ex/status/1?A"} <= set(card)
