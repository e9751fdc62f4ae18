"""Token verification agrees with a plain Python check of the same rules on the
test tables' tokens (HMAC with the standard library; decryption is covered by the
published test vector in test_golden)."""

import base64
import binascii
import hashlib
import hmac
import re

from strata.functions import fernet
from strata.sources.tables import read_table

# The key the test tables' tokens were made with; it is published with the tables
# and protects nothing real.
TABLE_KEY = "CjbbhSUzUoxX3zQUHtsx1CXwFPxDF36spc-NGrBjWCA="
B64 = re.compile(r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?$")


def _first_failure(token, signing_key):
    if token is None:
        return "null_token"
    if not B64.match(token):
        return "malformed"
    try:
        raw = base64.urlsafe_b64decode(token)
    except (binascii.Error, ValueError):
        return "malformed"
    if len(raw) < 1 + 8 + 16 + 16 + 32 or (len(raw) - 57) % 16:
        return "malformed"
    if raw[0] != 0x80:
        return "bad_version"
    if not hmac.compare_digest(hmac.new(signing_key, raw[:-32], hashlib.sha256).digest(), raw[-32:]):
        return "bad_signature"
    return "signed"


def test_reasons_match_python(spark, data_dir):
    tokens = read_table(spark, f"{data_dir}/sf0.01", "vault_tokens")
    ring = fernet.keyring(spark, {"k": TABLE_KEY})
    got = {r.secret_id: r.reason for r in fernet.verify(tokens, "token", ring, "k").collect()}
    signing = base64.urlsafe_b64decode(TABLE_KEY)[:16]
    seen = set()
    for row in tokens.collect():
        expected = _first_failure(row.token, signing)
        if expected == "signed":
            assert got[row.secret_id] in ("valid", "bad_padding")
        else:
            assert got[row.secret_id] == expected, (row.secret_id, row.token)
        seen.add(got[row.secret_id])
    assert {"valid", "null_token", "malformed", "bad_signature"} <= seen


def test_health_counts_add_up(spark, data_dir):
    tokens = read_table(spark, f"{data_dir}/sf0.01", "vault_tokens")
    ring = fernet.keyring(spark, {"k": TABLE_KEY})
    health = {r.reason: r.tokens for r in fernet.token_health(tokens, "token", ring, "k").collect()}
    valid = fernet.decrypt_column(tokens, "token", ring, "k").where("is_valid").count()
    assert sum(health.values()) == tokens.count()
    assert health.get("valid", 0) == valid


def test_trailing_newline_and_unknown_key(spark, data_dir):
    import pytest

    tokens = read_table(spark, f"{data_dir}/sf0.001", "vault_tokens")
    ring = fernet.keyring(spark, {"k": TABLE_KEY})
    valid = fernet.verify(tokens, "token", ring, "k").where("reason = 'valid'").selectExpr("concat(token, '\n') AS token")
    assert {row.reason for row in fernet.verify(valid, "token", ring, "k").collect()} == {"malformed"}
    with pytest.raises(ValueError):
        fernet.verify(tokens, "token", ring, "other")
