"""Secret spans against hand-written cases. All keys, tokens and passwords here are made up for the test."""

import base64
import hashlib
import json

from freightlens.llm.secrets import find_secrets, redact, redact_secrets, secret_report


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


RSA = der(0x30, *[der(2, bytes([1]) * n) for n in (1, 128, 3, 128, 64, 64, 64, 64, 64)])
EC8 = der(0x30, der(2, b"\x00"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, b"k" * 34))


def text(b):
    return base64.b64encode(b).decode()


def test_literal_kinds():
    assert find_secrets('Password = "abcdef" x') == [("assign", 0, 18)]
    assert find_secrets("api_key:12345") == []
    # The short value is consumed together with its name, so the second name is not seen.
    assert find_secrets("password: token: abcdefgh") == []
    assert find_secrets("é AKIA" + "A" * 16 + " AKIAB") == [("access", 2, 22)]
    assert find_secrets("ab" * 12 + " " + "ab" * 11) == [("hex", 0, 24)]
    assert find_secrets("toKen=abcdefgh") == []
    assert find_secrets(None) == find_secrets("") == []


def test_keys_are_confirmed_by_their_lengths():
    for key in (RSA, EC8):
        assert find_secrets(f"key {text(key)} end") == [("key", 4, 4 + len(text(key)))]
        broken = key[:1] + bytes([key[1] ^ 1]) + key[2:]
        assert find_secrets(f"key {text(broken)} end") == []
    lines = "\n".join(text(RSA)[i : i + 64] for i in range(0, len(text(RSA)), 64))
    assert find_secrets(f"-----BEGIN-----\n{lines}\nand more") == [("key", 16, 16 + len(lines))]
    assert ("key", 2, 2 + 2 * len(EC8)) in find_secrets(f"x {EC8.hex()} y")
    field = lambda b: len(b).to_bytes(4, "big") + b
    ssh = b"openssh-key-v1\x00" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 51) + field(b"q" * 136)
    assert find_secrets(text(ssh)) == [("key", 0, len(text(ssh)))]
    assert find_secrets(text(ssh[:-9])) == []


def test_keys_in_indented_and_escaped_lines():
    lines = [text(RSA)[i : i + 64] for i in range(0, len(text(RSA)), 64)]
    for joint in ("\n    ", "\r\n\t", "\\n", "\\r\\n", "\\\\n"):
        key = joint.join(lines)
        before, after = f"key: -----BEGIN PRIVATE KEY-----{joint}", f"{joint}-----END PRIVATE KEY-----{joint}next: value"
        assert find_secrets(before + key + after) == [("key", len(before), len(before + key))]
        assert redact(before + key + after) == f"{before}[REDACTED]{after}"


def test_dsa_keys_encoded_files_and_keys_after_other_text():
    dsa = der(0x30, *[der(2, bytes([1]) * n) for n in (1, 128, 20, 128, 128, 20)])
    assert find_secrets(f"key {text(dsa)} end") == [("key", 4, 4 + len(text(dsa)))]
    assert find_secrets(text(der(0x30, *[der(2, bytes([1]) * 40)] * 5))) == []
    for key in (RSA, dsa, EC8):
        lines = "\n".join(text(key)[i : i + 64] for i in range(0, len(text(key)), 64))
        file = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n"
        certificate = f"-----BEGIN CERTIFICATE-----\n{text(b'made up ' * 40)}\n-----END CERTIFICATE-----\n"
        assert redact(f"tls.key: {text(file.encode())}\nkind: Secret") == "tls.key: [REDACTED]\nkind: Secret"
        assert redact(f"all: {text((certificate + file).encode())}\nnext") == "all: [REDACTED]\nnext"
        assert find_secrets(f"tls.crt: {text(certificate.encode())}") == []
        # A line of other text that could begin a key itself, and other base64 text in the same line.
        for before in ("AMABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJ\n", "MAMAMAMAMAMAMAMAMAMAMAMAMAMAMAMAMAMAMAMA", f"{text(EC8)}\n"):
            assert ("key", len(before), len(before + lines)) in find_secrets(f"{before}{lines}\nand more")
        hexed = "30" * 8 + key.hex()
        assert ("key", 16, len(hexed)) in find_secrets(hexed)


def test_long_texts_take_little_time():
    blob = "MIIE" + "MAMB30x/" * 40_000
    assert find_secrets(blob) == []
    assert find_secrets(f"{blob}\n{text(RSA)}") == [("key", len(blob) + 1, len(blob) + 1 + len(text(RSA)))]
    assert find_secrets("30" * 50_000) == [("hex", 0, 100_000)]


def test_signed_tokens_need_an_algorithm():
    part = lambda o: base64.urlsafe_b64encode(json.dumps(o).encode()).decode().rstrip("=")
    good, bad = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2ln", f"{part({'a': 'HS256'})}.{part({'sub': 1})}.c2ln"
    assert find_secrets(f"{good} {bad}") == [("token", 0, len(good))]


def test_redaction_leaves_nothing_to_find():
    dirty = f"a password=hunter22 b {'0f' * 20} c token: {text(RSA)}"
    assert redact(dirty) == "a [REDACTED] b [REDACTED] c [REDACTED]"
    assert find_secrets(redact(dirty)) == []


def test_report_and_redaction_of_tables(spark):
    schema = "doc_id long, text string, n_chars long, clean_text string, found int"
    rows = [(1, "secret=abcdef " + "0a" * 12, 38, "z", 1), (2, None, None, None, 2), (2, "", 0, "z", 2), (None, "clean", 99, "z", 3)]
    docs = spark.createDataFrame(rows, schema)
    report = {(r.doc_id, r.spans): r for r in secret_report(docs).collect()}
    first = report[(1, "assign:0:13,hex:14:38")]
    assert (first.n_assign, first.n_access, first.n_hex) == (1, 0, 1)
    assert first.base_sha256 == hashlib.sha256(b"assign:0:13,hex:14:38").hexdigest()
    assert len(report) == 3
    out = redact_secrets(docs)
    assert out.columns == docs.columns
    assert sorted(map(repr, out.collect())) == sorted(map(repr, spark.createDataFrame([(1, "[REDACTED] [REDACTED]", 21, "z", 1), *rows[1:]], schema).collect()))
    assert secret_report(docs.limit(0)).collect() == []
