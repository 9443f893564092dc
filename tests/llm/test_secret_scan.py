"""All passwords, keys and tokens below are made up for the tests."""

import base64
import hashlib
import json
import random

from tallyspark.llm.secret_scan import find_secrets, secret_scan, secrets_in

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def made_up_rsa_key(seed=1):
    rng = random.Random(seed)
    return der(0x30, der(2, b"\0"), *[der(2, b"\x01" + rng.randbytes(n)) for n in (128, 3, 128, 64, 64, 64, 64, 64)])


def wrapped_in(key):
    return der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01"), der(5)), der(4, key))


def made_up_token(header):
    parts = [json.dumps(header).encode(), b'{"sub":"made up"}', b"no real signature bytes"]
    return ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in parts)


def run_end(text, at, allowed):
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def assigned_at(text, start):
    """End of the assignment that starts at ``start``, and the length of its value, read letter by letter."""
    for name in NAMES:
        if text[start : start + len(name)].lower() == name and text[start : start + len(name)].isascii():
            at = start + len(name)
            at += text[at : at + 1] in ("'", '"') and text[at : at + 1] != ""
            at = run_end(text, at, " ")
            if text[at : at + 1] not in (":", "="):
                continue
            at = run_end(text, at + 1, " ") if text[at : at + 1] else at
            at += text[at : at + 1] in ("'", '"') and text[at : at + 1] != ""
            if (end := run_end(text, at, VALUE)) > at:
                return end, end - at
    return None


def brute_force(text):
    found, at = [], 0
    while at < len(text):
        hit = assigned_at(text, at)
        if hit and hit[1] >= 12:
            found.append((at, 0, hit[0]))
        at = hit[0] if hit else at + 1
    for order, lead, allowed, least in ((1, "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 18), (2, "", set("0123456789abcdef"), 16)):
        at = 0
        while at < len(text):
            end = run_end(text, at + len(lead), allowed) if text.startswith(lead, at) else at
            if end > at + len(lead):
                found += [(at, order, end)] if end - at >= least else []
                at = end
            else:
                at += 1
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def test_written_secrets_match_brute_force():
    rng = random.Random(3)
    pieces = [*NAMES, "Token", "API_KEY", "ſecret", "=", ": ", " ", "'", '"', "AKIA", "AKIAZ9", "deadbeef", "0123456789abcdef", "XYZ", "é", "\n", "==", "longervalue12"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert [s for s in secrets_in(text) if s[0] in ("assign", "access", "hex")] == brute_force(text), text


def test_encoded_keys_are_confirmed_by_structure():
    rsa = made_up_rsa_key()
    openssh = b"openssh-key-v1\0" + b"".join(
        [len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")] + [b"\0\0\0\1"] + [len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"s" * 136)]
    )
    for key in (rsa, wrapped_in(rsa), wrapped_in(b"\x04\x20" + b"k" * 32), openssh):
        code = base64.b64encode(key).decode()
        lines = "\n".join(code[i : i + 64] for i in range(0, len(code), 64))
        for body in (code, lines, lines.replace("\n", "\r\n"), lines.replace("\n", "\\n"), key.hex().upper()):
            text = f"Überschrift\\n{body}\nafter"
            start = text.index(body)
            assert [s for s in secrets_in(text) if s[0] == "private_key"] == [("private_key", start, start + len(body))]


def test_look_alikes_are_not_reported():
    rsa = made_up_rsa_key()
    public = der(0x30, der(0x30, der(6, b"\x2a\x03"), der(5)), der(3, b"\0" + rsa[:100]))
    for data in (public, rsa[:-40], b"\x30\x82\xff\xff" + rsa[4:], b"openssh-key-v1\0" + b"\xff" * 80, random.Random(2).randbytes(400)):
        assert secrets_in(base64.b64encode(data).decode().replace("=", "")) == []
    assert secrets_in("MARY MALONE and her eyes. Map.of.x eyJ.eyJ.x") == []


def test_signed_tokens():
    token = made_up_token({"alg": "HS256", "typ": "JWT"})
    assert secrets_in(f"see {token}, please") == [("signed_token", 4, 4 + len(token))]
    for header in ({"alg": "none"}, {"typ": "JWT"}, ["alg"], {"alg": 5}):
        assert secrets_in(made_up_token(header)) == []


def test_tables_with_nulls_repeats_and_clashing_columns(spark):
    secret = "é password = 'correct-horse-battery'"
    rows = [(1, None, "a"), (2, "", "b"), (None, secret, "c"), (3, secret, "d"), (3, secret, "d"), (4, "x " * 200_000 + "AKIA" + "Q" * 16, "e")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assign = [("assign", 2, len(secret) - 1)]
    want = [[], [], assign, assign, assign, [("access", 400_000, 400_020)]]
    assert [[tuple(s) for s in r["spans"]] for r in got] == want
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_document_report(spark, tmp_path):
    text = "token: abcdefabcdefabcdef " + made_up_token({"alg": "ES256"})
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in secret_scan(spark, str(tmp_path)).collect()}
    assert rows[1][1:4] == (1, 0, 1) and rows[2][1:4] == (0, 0, 0)
    assert rows[1]["base_sha256"] == hashlib.sha256(b"assign:0:25,hex:7:25").hexdigest()
    assert rows[1]["spans"] == f"assign:0:25,hex:7:25,signed_token:26:{len(text)}"
    assert (rows[2]["base_sha256"], rows[2]["spans"]) == (hashlib.sha256(b"").hexdigest(), "")
