"""Generate small synthetic tables for fuzz testing. The data is much messier than real data.

Values are drawn from small domains, so keys collide across rows and tables in every way the schemas
allow: tasks share a file, files mix sources, timestamps tie, and every nullable field is often null.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from postlake.schemas import POST_FIELDS, TABLE_SCHEMAS
from tests.captures import bluesky_response, reddit_response, x_page
from tests.helpers import at

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TIMES = [
    at(days=day, minutes=minute)
    for day in (-20, -7, 0, 1)
    for minute in (-0.001, 0, 5, 10, 20.001)
]
COUNTS = [0, 0, 1, 3, 20, 2**40]
KEYWORDS = ["liga", "Liga", "liga azul", "ação", "z&v *", "🔥", "￮"]
TOKENS = [
    *KEYWORDS,
    "azul",
    "#Tema",
    "#tema_2",
    "a#b",
    "@Ana",
    "@bia.",
    "a@caio",
    "@dó",
    "\n",
    "\xa0",
    "'",
    '"',
    "\\",
]
TOKENS += ["http://www.a.example.", "HTTPS://b.example/x", "http://"]

VALUES_BY_COLUMN = {
    "job_id": [f"j{n}" for n in range(14)] + ["j0"] * 6,
    "extraction_name": [f"e{n}" for n in range(40)] + ["e0"] * 15,
    "source": ["reddit", "reddit", "bluesky", "x", "x", "other"],
    "keyword": KEYWORDS,
    "keywords_path": ["config/keywords.txt", "a.txt", "A.txt"],
    "line_text": [*KEYWORDS, " liga\xa0", "", "\t"],
    "post_id": [f"p{n}" for n in range(90)] + ["p0"] * 30 + [" p1", "", " "],
    "author": ["Ana", "", " "],
    "author_username": ["ana", "ana", "Ana", "bia", "caio", "", " "],
    "subreddit": ["s", "S", ""],
    "score": [-5, *COUNTS],
    "status": ["completed", "completed", "failed", "failed", "running", "odd"],
    "kind": ["job_start", "task_start", "task_finish", "task_finish", "job_finish"],
    "error_message": ["", "two\nlines"],
    "user_raw": ["Ana\n@ana", "Ana", "\n", " \n@@b\nc"],
    "href": ["", "/home", *(f"/u/status/{n}" for n in range(25))],
    "datetime_raw": ["2026-01-05", "2026-01-05 10:00-03:00", "2026-13-01", ""],
    "text_raw": [" ", "a" * 30 + "b", "a" * 30 + " c", "oi  gente"],
    "max_workers": ["1", " 4", "4", "0"],
    "scroll_round": [0, 0, 0, 0, 1, 2, 5, 6, 7, 12, 13],
    "seq": range(-5, 5000),
    **dict.fromkeys(["pos", "card_pos", "line_no"], range(1, 300)),
    **dict.fromkeys(
        ["reply_raw", "retweet_raw", "like_raw"], ["", "7", "1,2 mil", "1.2.3k", "x"]
    ),
}
VALUES_BY_TYPE = {
    "string": ["", " v ", "w"],
    "int": [1, 3, 20],
    "bigint": COUNTS,
    "boolean": [True, False],
    "timestamp": TIMES,
}

# Per table: (rows to generate, key columns, whether duplicate rows are allowed, non-null columns).
TABLE_SPECS = {
    "keyword_lines": (16, "keywords_path line_no", False, "line_text"),
    "run_settings": (12, "job_id", False, "requested_at"),
    "responses": (
        120,
        "extraction_name scroll_round",
        True,
        "job_id source keyword collected_at",
    ),
    "x_cards": (
        500,
        "extraction_name scroll_round card_pos",
        True,
        "keyword collected_at",
    ),
    "fetched_posts": (
        200,
        "extraction_name pos",
        True,
        "job_id keyword source collected_at",
    ),
    "lake_posts": (
        600,
        "extraction_name pos",
        False,
        "post_id source author collected_at text url",
    ),
    "lake_files": (60, "object_key", False, "modified_at body"),
    "extraction_jobs": (
        16,
        "job_id",
        False,
        "status started_at total_keywords per_keyword_limit total_fetched total_inserted total_duplicates",
    ),
    "extraction_job_tasks": (
        250,
        "job_id source keyword",
        False,
        "status fetched_count inserted_count duplicate_count started_at",
    ),
    "ledger_events": (700, "seq", True, "kind event_at job_id"),
    "purge_requests": (5, "job_id requested_at", True, ""),
}


class _FuzzDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.choose = self.random.choice

    def rows(self, table_name):
        num_rows, key_columns, allow_duplicates, non_null_columns = TABLE_SPECS[
            table_name
        ]
        generated_rows = (
            self.row(
                TABLE_SCHEMAS[table_name], f"{key_columns} {non_null_columns}".split()
            )
            for _ in range(num_rows)
        )
        unique_rows = list(
            {
                tuple(row[column] for column in key_columns.split()): row
                for row in generated_rows
            }.values()
        )
        return unique_rows + unique_rows[::4] * allow_duplicates

    def row(self, fields, non_null_columns):
        row = {}
        for column, data_type in fields.items():
            null_rate = (
                0
                if column in non_null_columns
                else 0.9 if column == "error_message" else 0.15
            )
            row[column] = (
                None
                if self.random.random() < null_rate
                else self.value(column, data_type, row)
            )
        return row

    def value(self, column, data_type, row):
        if column in ("text", "title"):
            return self.choose(["", "liga", " ".join(self.random.choices(TOKENS, k=5))])
        if (column, data_type) == ("per_keyword_limit", "string"):
            return self.choose(["2", "+2 ", "999", "x"])
        if column == "payload":
            return self.payload(row["source"])
        if column == "object_key":
            source = self.choose(["x", "a b"])
            day = self.choose(["04", "05", "5", "99"])
            file_name = self.choose(["a", "b", "_c", "d.e", "é%"])
            return f"raw/source={source}/year=2026/month=01/day={day}/{file_name}.jsonl"
        if column == "body":
            return "\n".join(self.line() for _ in range(self.random.randrange(8)))
        return self.choose(VALUES_BY_COLUMN.get(column, VALUES_BY_TYPE[data_type]))

    def loose(self, **domains):
        return {
            name: self.choose([*values, None])
            for name, values in domains.items()
            if self.random.random() < 0.85
        }

    def payload(self, source):
        texts = ["", " a ", "b"]
        counts = [3, -2.5, True, " 7", "x", [1], 1e30]
        timestamps = ["", "2026-01-05T10:00:00.1234567Z", "ontem"]
        items = range(self.random.randrange(5))
        if source == "x":
            return x_page(*(self.random.randrange(9) for _ in items))
        if source == "reddit":
            fields = dict.fromkeys(
                ["id", "author", "title", "selftext", "permalink", "url", "subreddit"],
                texts,
            )
            fields |= {
                "score": counts,
                "num_comments": counts,
                "over_18": [0, "", "no", {}],
                "created_utc": [1.5, "1"],
            }
            full_payload = reddit_response(*(self.loose(**fields) for _ in items))
        else:
            fields = {
                "uri": ["at://a/b/c", " at://a/b ", "at:///x/", ""],
                "cid": texts,
                "indexedAt": timestamps,
                "likeCount": counts,
            }
            fields["author"] = [
                self.loose(handle=texts, displayName=texts) for _ in range(3)
            ]
            fields["record"] = [
                self.loose(
                    text=texts, createdAt=timestamps, langs=[["PT-br"], ["en"], "pt"]
                )
                for _ in range(3)
            ]
            full_payload = bluesky_response(*(self.loose(**fields) for _ in items))
        return self.choose([full_payload] * 6 + [full_payload[:-1], "[]"])

    def line(self):
        record = self.row(
            POST_FIELDS, ["post_id", "source", "author", "collected_at", "text"]
        )
        line = json.dumps(
            record, default=lambda timestamp: timestamp.isoformat(), ensure_ascii=False
        )
        return self.choose([line] * 6 + [line + "\r", line[:40], line + "}", " "])


def write_fuzzed_tables(data_dir, seed):
    generator = _FuzzDataGenerator(seed)
    write_tables(data_dir, {name: generator.rows(name) for name in TABLE_SCHEMAS})


def write_tables(data_dir, rows_by_table):
    """Write each table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, fields in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {field: ARROW_TYPES[data_type] for field, data_type in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
