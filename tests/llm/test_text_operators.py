"""Operators with one right answer, against plain Python on tables and on odd rows."""

import base64
import json
import random

import pytest

from contrail.llm import compression, decontamination, jobs, lines, repeats, secrets
from tests.llm import brute

# Made up for the tests: blanks of every kind, no text, one long word, repeated lines and rows.
PASSAGE = " ".join(f"word{i}" for i in range(60))
LINE = "a line of more than twenty characters"
ODD = [
    (1, None), (2, ""), (3, " \t\n\x0b\x0c\r "), (4, "x" * 3000), (5, PASSAGE), (6, "before " + PASSAGE + "\nafter"),
    (6, "before " + PASSAGE + "\nafter"), (None, PASSAGE.upper()), (7, "\n".join([LINE, "\t" + LINE.upper() + " ", "short", ""])),
    (8, LINE), (9, LINE + "\n\n"), (10, "ab " * 20_000), (11, "Ünï cödé " * 40), (12, "a  b c d e"), (13, PASSAGE.replace(" ", "\n")),
]


def _sorted(found):
    return sorted((tuple(x) for x in found), key=lambda x: (x[0] is None, x[0] or 0, str(x)))


@pytest.mark.parametrize("job, columns, expected", [
    (jobs.compression_quality, 7, brute.text_counts),
    (jobs.repeated_lines, 4, brute.repeated_lines),
    (jobs.repeated_passages, 4, brute.repeated_passages),
    (jobs.secret_spans, 5, brute.secrets),
])
def test_tables(spark, folder, rows, job, columns, expected):
    found = job(spark, folder)
    if job is jobs.compression_quality:
        found = found.select("doc_id", *compression.FEATURES, "base_failed")
    assert _sorted(x[:columns] for x in found.collect()) == _sorted(expected([x[:2] for x in rows]))


def test_contamination_of_tables(spark, folder, rows):
    items = [tuple(x) for x in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    found = jobs.benchmark_contamination(spark, folder).collect()
    assert _sorted(found) == _sorted(brute.contamination([x[:2] for x in rows], items))


def test_repeats_of_odd_rows(make_docs):
    found = repeats.remove_repeats(make_docs(ODD)).collect()
    expected = brute.repeated_passages(ODD)
    assert _sorted((x.doc_id, x.n_words, x.n_removed, brute.sha256(x.kept_text)) for x in found) == _sorted(expected)


@pytest.mark.parametrize("window", [2, 3, 7])
def test_repeats_of_random_words(make_docs, window):
    draw = random.Random(window)
    rows = [(i, " ".join(draw.choices("abc", k=draw.randrange(30)))) for i in range(12)]
    found = repeats.remove_repeats(make_docs(rows), window=window).collect()
    expected = brute.repeated_passages(rows, window)
    assert _sorted((x.doc_id, x.n_words, x.n_removed, brute.sha256(x.kept_text)) for x in found) == _sorted(expected)


def test_lines_of_odd_rows(make_docs):
    found = lines.drop_repeated_lines(make_docs(ODD)).collect()
    expected = brute.repeated_lines([(-1 if i is None else i, t) for i, t in ODD])
    assert _sorted((-1 if x.doc_id is None else x.doc_id, x.n_lines, x.n_dropped, brute.sha256(x.kept_text)) for x in found) == _sorted(expected)


def test_contamination_of_odd_rows(spark, make_docs):
    items = [("a", "Word1, word2; word3 word4 word5 word6 word7 word8 word9 word10 word11"), ("b", "AB"), ("c", None), ("d", "."), (None, "cödé ünï")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_contamination(make_docs(ODD), tests).collect()
    expected = brute.contamination(ODD, items)
    assert _sorted((x.doc_id, x.n_words, x.n_hit, len(x["items"])) for x in found) == _sorted(x[:4] for x in expected)


def test_removing_contaminated_keeps_columns(spark, make_docs):
    tests = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    docs = make_docs(ODD)
    left = decontamination.remove_contaminated(docs, tests)
    assert left.columns == docs.columns
    assert sorted(x.doc_id for x in left.collect()) == [1, 2, 3, 4, 7, 8, 9, 10, 11, 12]


def test_empty_tables(spark, make_docs):
    none, tests = make_docs([]), spark.createDataFrame([], "item_id string, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert decontamination.find_contamination(none, tests).count() == 0
    assert decontamination.find_contamination(make_docs(ODD), tests).where("n_hit > 0").count() == 0
    assert compression.judge_compression(none).count() == 0
    assert secrets.scan_secrets(none).count() == 0


def test_compression_bands(make_docs):
    draw = random.Random(1)
    prose = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(800))
    noise = " ".join(base64.b85encode(draw.randbytes(40)).decode() for _ in range(200))
    again = " ".join(f"{i} is the same sentence over and over" for i in range(300))
    docs = compression.judge_compression(make_docs([(1, prose), (2, noise), (3, again), (4, ""), (5, None)]))
    assert {x.doc_id: x.quality.kept for x in docs.collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}


def _der(tag: int, content: bytes) -> bytes:
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])
    return bytes([tag]) + head + content


def test_structures_are_confirmed():
    # Made-up numbers in the layout of a key, and a made-up token.
    key = _der(0x30, b"".join(_der(2, bytes([n]) * 40) for n in range(1, 10)))
    broken = key[:-1]
    url = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{url({'alg': 'HS256'})}.{url({'sub': '1'})}.c2lnbmF0dXJl"
    unsigned = f"{url({'typ': 'x'})}.{url({'sub': '1'})}.c2lnbmF0dXJl"
    kinds = lambda text: [secrets.KINDS[k] for _, k, _ in secrets.find_secrets(text)]
    encoded, wrapped = base64.b64encode(key).decode(), base64.encodebytes(key).decode()
    assert kinds(f"é {encoded} ") == ["der_key"]
    assert kinds(f"{base64.b64encode(broken).decode()}") == []
    assert "der_key" in kinds(key.hex())
    assert "private_key" in kinds(f"-----BEGIN RSA PRIVATE KEY-----\n{wrapped}-----END RSA PRIVATE KEY-----")
    assert kinds(f"see {token}.") == ["signed_token"]
    assert kinds(unsigned) == []


def test_wrapped_and_escaped_keys():
    # Made-up numbers in the layout of a key.
    key = _der(0x30, b"".join(_der(2, bytes([n]) * 40) for n in range(1, 10)))
    encoded = base64.b64encode(key).decode()
    lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
    spans = lambda text: {(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text)}
    for end in ("\n", "\r\n", "\\n", "\\r\\n", "\n    "):
        body = end.join(lines)
        assert spans(f"key:{end}{body}{end}and more words") == {("der_key", body)}
        pem = f"-----BEGIN PRIVATE KEY-----{end}{body}{end}-----END PRIVATE KEY-----"
        assert ("private_key", pem) in spans(json.dumps({"key": 1}) + f' "{pem}{end}"')
        assert spans(end.join(lines[:-1])) == set()
    assert spans(f"{encoded}\n{encoded}\n") == {("der_key", encoded)}
