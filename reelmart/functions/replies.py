"""Build requests and parse responses for the name-to-gender lookup API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.text import transliterate_latin
from reelmart.model import LOOKUP_FAILED

_ENVELOPE_SCHEMA = (
    "bodies array<struct<data struct<FGNL struct<gender variant>>>>, seal string"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def lookup_key(full_name: Column | str) -> Column:
    """Format a name for the API by transliterating Latin letters to ASCII and replacing spaces with ``+``."""
    return F.replace(transliterate_latin(full_name), F.lit(" "), F.lit("+"))


def request_url(key: Column | str, template: str) -> Column:
    """Replace ``{}`` in the template with the URL-encoded key, preserving plus signs."""
    if "{}" not in template:
        raise ValueError(f"the URL template has no {{}} to put the name in: {template}")
    encoded_key = F.url_encode(F.replace(key, F.lit("+"), F.lit(" ")))
    return F.replace(F.lit(template), F.lit("{}"), encoded_key)


def call_succeeded() -> Column:
    """Check whether the response ``status`` is 200. Timeouts have a null status and count as failures."""
    return F.col("status").eqNullSafe(200)


def parse_gender(body: Column | str) -> Column:
    """Extract the string at ``data.FGNL.gender``, or null if there is none or the body is invalid JSON.

    Spark's JSON functions stop after the first value and coerce numbers to strings. Wrapping the
    body in an envelope detects trailing content, and a variant preserves the field's type.
    The envelope ends with a checksum of the body (``seal``), so the body cannot spoof its ending.
    """
    checksum = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"bodies":['), body, F.lit('],"seal":"'), checksum, F.lit('"}')
    )

    def extract_gender(envelope: Column) -> Column:
        gender = F.get(envelope["bodies"], 0)["data"]["FGNL"]["gender"]
        is_single_value = (envelope["seal"] == checksum) & (
            F.size(envelope["bodies"]) == 1
        )
        is_string = F.schema_of_variant(gender) == "STRING"
        return F.when(is_single_value & is_string, gender.cast("string"))

    # Bind the envelope to a lambda argument so it is parsed once rather than once per reference.
    return F.transform(
        F.array(F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_gender,
    )[0]


def reply_label(fallback: str | None = LOOKUP_FAILED) -> Column:
    """Return the predicted gender, null for a malformed response, or ``fallback`` for a failed request."""
    return F.when(call_succeeded(), parse_gender("body")).otherwise(fallback)
