import os
import random
import re
import string

import zstandard

from alertlake.llm import secret_scan as S
from tests.conftest import data_dir

#: The fixed patterns as plain expressions.
PLAIN = [
    r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    r"AKIA[A-Z0-9]+", r"[0-9a-f]+",
]


def _plain(text):
    fits = [lambda m: len(m[2]) >= 6, lambda m: len(m[0]) >= 20, lambda m: len(m[0]) >= 24]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if fits[k](m))


def test_fixed_spans_equal_plain_expressions():
    rng = random.Random(3)
    # Made-up credentials, cut and joined at random.
    parts = ["password", "TOKEN", "api_key", "toKen", "=", ": ", '"', "AKIA", "ABCD1234", "ABCDEFGH", "0123456789ab", "cdef", " ", "é", "x", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 10)))
        assert S.fixed_spans(text) == _plain(text), text


def test_random_string_is_reported_and_identifier_is_not(spark):
    texts = [
        "the private signature qX7vR2mKp9TzL4wYb8NcJ5hD must stay",  # made up for the test
        "the private signature_file_name_of_signature_file must stay", "secret handling_of_secret_handling here", None, "",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in S.secret_spans(docs).collect()}
    assert got == {0: [(22, 3, 46)], 1: [], 2: [], 3: [], 4: []}
    assert S.secret_spans(docs.limit(0)).count() == 0


def test_random_keys_of_all_lengths_and_alphabets_are_novel():
    rng = random.Random(4)
    compressor = zstandard.ZstdCompressor(level=9)
    words = "the of and to in that it for was on with as his they be at one have this from or had by hot word but what some we can".split()
    alphabets = [string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, "0123456789ABCDEF"]
    for characters in alphabets:
        for length in (20, 32, 40, 64, 200):
            key = lambda: "".join(rng.choices(characters, k=length))  # made-up credentials
            prose = [S.novelty(key(), " ".join(rng.choices(words, k=180)), compressor) for _ in range(50)]
            keys = [S.novelty(key(), "".join(f"NAME_{i}={key()}\n" for i in range(800 // length)), compressor) for _ in range(50)]
            for found in (prose, keys):
                assert sum(n >= 0.9 for n in found) >= 48, (length, characters, sorted(found)[:5])
    around = " ".join(rng.choices(words, k=180)) + " read_signature_file and write_signature_name "
    assert S.novelty("write_signature_file", around, compressor) < 0.5


def test_candidates_start_within_reach_and_go_on_over_key_lines():
    rng = random.Random(8)
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=n))  # made-up credentials
    found = lambda text: [text[s:e] for s, _, e, *_ in S.candidates(text, [])]
    for gap in range(1, 45):
        one = key(30)
        assert found("credential" + " " * gap + one) == ([one] if gap <= 40 else []), gap
    one = key(40)
    assert found(f"PRIVATE_KEY={one}") == [one]
    assert found(f"key {one}\nplain words follow here_and_a_long_name") == [one]
    lines = [key(64) for _ in range(24)] + [key(10) + "=="]
    for mark in ("\n", "\r\n", "\\n"):
        text = mark.join(["x -----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----", "plain words"])
        assert found(text) == [*lines[:23], mark.join(lines[23:])]


#: Ordinary names, paths and addresses.
NAMES = """
kubernetes_deployment_controller /usr/local/share/applications registry.internal.example.com customerInvoiceRepository
MaximumConnectionTimeout src/components/navigation/Sidebar.tsx read_configuration_from_file org.apache.commons.lang
http_request_handler_factory /var/lib/postgresql/data/base ip-10-0-12-34.eu-west.compute.internal user_profile_picture_url
MAX_UPLOAD_SIZE_IN_BYTES documentation/getting-started.md AbstractWidgetFactoryBean calculate_monthly_payment
mail.northern-university.example.org build/output/release/app.min.js enable_experimental_features background_worker_thread
/home/martin/projects/website/index.html temperature_sensor_reading www.weather-report.example.net transaction_history_table
""".split()


def test_keys_are_reported_and_ordinary_names_are_not(spark):
    rng = random.Random(9)
    prose = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).where("lang = 'en'").select("text").limit(40)
    prose = [r.text for r in prose.collect() if r.text]
    alphabets = [string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_lowercase]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=rng.choice([20, 24, 32, 40, 64]))) for _ in range(400)]  # made-up credentials

    def among(found):
        text = rng.choice(prose)
        cut = rng.randint(0, len(text))
        return f"{text[:cut]} private key {found} {text[cut:]}"

    rows = [(i, among(s)) for i, s in enumerate(keys + NAMES * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: {(s.start, s.end) for s in r.spans} for r in S.secret_spans(docs).collect()}
    place = lambda i, s: (rows[i][1].index(f"private key {s} ") + 12, rows[i][1].index(f"private key {s} ") + 12 + len(s))
    reported = [place(i, s) in spans[i] for i, s in enumerate(keys + NAMES * 20)]
    assert sum(reported[: len(keys)]) >= 0.95 * len(keys)
    assert sum(reported[len(keys) :]) <= 0.02 * len(NAMES) * 20
