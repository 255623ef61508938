"""Column expressions for paths, URLs and text hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_visible(path: Column) -> Column:
    """Check that no segment of a relative path starts with ``.`` or ``_``."""
    prefixed_path = F.concat(F.lit("/"), path)
    return ~F.replace(prefixed_path, F.lit("/_"), F.lit("/.")).contains("/.")


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 hash for use in keys and state, to avoid shuffling or storing ``text``."""
    return F.unhex(F.sha2(text, 256))


def encode_url_segment(text: Column) -> Column:
    """Percent-encode every byte of ``text`` except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    for form_encoding, path_encoding in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(path_encoding))
    return encoded


def safe_folder_name(name: Column) -> Column:
    """Return a non-hidden folder name that is safe on any file system and unique to ``name``.

    Short lowercase words are unchanged. Null, empty and all other names end in ``~`` and a unique suffix.
    """
    prefix = F.left(F.regexp_replace(F.lower(name), "[^a-z0-9]", ""), F.lit(16))
    return (
        F.when(name.isNull(), "~null")
        .when(name.rlike(r"\A[a-z0-9][a-z0-9_-]{0,47}\z"), name)
        .otherwise(F.concat(prefix, F.lit("~"), F.left(F.sha2(name, 256), F.lit(32))))
    )
