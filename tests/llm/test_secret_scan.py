"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re
import time
import timeit

import pytest

from postlake.llm import jobs
from tests.helpers import read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import documents

ACCESS_ID = "AKIA" + "MADEUP00" * 2
ARMOURED_KEY = f"-----BEGIN MADE UP KEY-----{'madeUp42' * 20}-----END MADE UP KEY-----"

CASES = {
    f"x{ACCESS_ID}y {ACCESS_ID[:-1]}": [("access", ACCESS_ID)],
    f"{'a' * 23} G{'0f' * 12}": [("hex", "0f" * 12)],
    f'🔥 ToKeN" : "{"ab" * 12}"': [
        ("assign", 'ToKeN" : "' + "ab" * 12),
        ("hex", "ab" * 12),
    ],
    "secret=token:abcdef": [],
    "ſecret = abcdefgh": [],
    'password = "made!up#Value9"': [("literal", "made!up#Value9")],
    'String dbPwd = "madeUp123";': [("literal", "madeUp123")],
    'signing_key: str = "madeUp123"': [("literal", "madeUp123")],
    '{"client_secret_v2": "made-up-1"}': [("literal", "made-up-1")],
    "config['db_pass'] => 'made\\'Up1'": [("literal", "made\\'Up1")],
    "export DB_PWD=madeupword\nuser: ana1234": [("literal", "madeupword")],
    "credentials: made@up42  # note": [("literal", "made@up42")],
    "<passphrase>made up 42</passphrase><pwd>madeUp42</pwd>": [("literal", "madeUp42")],
    'dsn = "Server=db;Pwd=madeUp42;Port=1"': [("literal", "madeUp42")],
    "postgres://ana:madeUp42@db.example/app": [("literal", "madeUp42")],
    'a = "made"\nb = a + "Up42"\nc = b\npwd := c': [
        ("propagated", "made"),
        ("propagated", "Up42"),
    ],
    'X=madeUp42\nAUTH="Basic ${X}"': [
        ("propagated", "madeUp42"),
        ("literal", "Basic "),
    ],
    'pwd = "mad"\npwd += "eUp42"': [("propagated", "mad"), ("literal", "eUp42")],
    'v = "madeUp42"\nv = read()\npwd = v': [],
    'v = "madeUp42"\ntitle = v\npwd = os.environ["PWD"]': [],
    'pwd_file = "/etc/app/pw1"\npwd = "changeme"\npwd = "${UNSET}"\npwd == "madeUp42"': [],
    'monkey = "madeUp42"\nsecret_note = "Please keep this to yourself"\nThe key: patience.': [],
    'pwd = """made\nUp42"""\nnote = "madeUp43"': [("literal", "made\nUp42")],
    "db:\n  private_key: |\n    made\n    Up42\n  host: madeUp43": [
        ("literal", "made\n    Up42")
    ],
    f'ssh_key = "{ARMOURED_KEY}"': [("literal", ARMOURED_KEY)],
    'v = "madeUp42"\nlogin.setPassword(v)': [("propagated", "madeUp42")],
    'pwd, user = read(), "madeUp42"\nsetPassword(typed42)\nsetTitle("madeUp42")': [],
    'fields = ("password", "madeUp42")\npwd = ask("Login", "madeUp42")': [],
    'credentials:\n  "madeUp42": 1\nUse --password instead of --pwd --level=42': [],
    '<add key="Greeting-Text-Number_1!" value="madeUp42"/>': [],
    "db:\n  pwd: madeupword\r\n  old_pwd: TextField\nThe pwd: patience": [
        ("literal", "madeupword")
    ],
    'passphrase = "made up words to remember"': [
        ("literal", "made up words to remember")
    ],
    'pwds = ["madeUp42",\n  "madeUp43"]\nusers = ["ana12345"]': [
        ("literal", "madeUp42"),
        ("literal", "madeUp43"),
    ],
    'v = "madeUp42"\n  # v = read()\n// v = ""\npwd = v': [("propagated", "madeUp42")],
    'pwd = "mad" + "eUp" "42"': [
        ("literal", "mad"),
        ("literal", "eUp"),
        ("literal", "42"),
    ],
}
CASES |= {
    template.replace("VALUE", "madeUp42"): [("literal", "madeUp42")]
    for template in (
        'login.setPassword("VALUE");',
        'props.put("db.password", "VALUE")',
        "define('DB_PASSWORD', 'VALUE');",
        'accounts[0].pwd = "VALUE"',
        'char pwd[16] = "VALUE";',
        'user, pwd, port = "ana12345", "VALUE", 5432',
        'connect(\n    host, pwd = "VALUE")',
        'pwd = old = "VALUE"',
        '"pwd":\n    "VALUE"',
        'pwd = os.getenv("LOGIN", "VALUE")',
        'pwd = os.environ.get("LOGIN") or "VALUE"',
        'const pwd = process.env.LOGIN ?? "VALUE"',
        "DB_PWD=${LOGIN:-VALUE}",
        '<add key="ApiKey" value="VALUE"/>',
        "<name>db.password</name>\n<value>VALUE</value>",
        "<dsn>Server=db;Pwd=VALUE</dsn>",
        "- name: DB_PASSWORD\n  value: VALUE",
        '#define DB_PWD "VALUE"',
        "FROM base\nENV DB_PWD VALUE",
        "run: |\n  client --password VALUE --user ana12345",
        "Authorization: Bearer VALUE",
    )
}


def test_sample_spans_match_reference_regexes(spark, data_dir):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    expected = []
    for row in read_stored_rows(data_dir, "documents"):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, row["text"])
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(span for _, _, span in spans)
        counts = (serialized_spans.count(kind) for kind, _, _ in patterns)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_tuples(jobs.secret_scan(spark, data_dir)) == sorted(expected)
