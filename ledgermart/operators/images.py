"""Token image source resolution and media type detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    startswith,
    substr,
    translate,
    unbase64,
    when,
)

from ledgermart.relational.keys import get_latest_parsed

IPFS_GATEWAY = "https://gateway.example/ipfs/"
_IPFS_SCHEME = "ipfs://"

# Magic bytes that identify each image format.
_SIGNATURES = {
    "image/png": b"\x89PNG",
    "image/jpeg": b"\xff\xd8\xff",
    "image/gif": b"GIF8",
    "image/svg+xml": b"<svg",
}


def token_images(masters: DataFrame, gateway: str = IPFS_GATEWAY) -> DataFrame:
    """Return each token's image and its `kind`: embedded (base64-decoded), url, invalid or missing."""
    encoded = translate("image_data", "\r\n", "")
    is_base64 = encoded.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (length(encoded) % 4 == 0)
    is_ipfs = col("image").rlike(rf"(?i)\A{_IPFS_SCHEME}")
    content_id = substr("image", lit(len(_IPFS_SCHEME) + 1))
    kind = (
        when(col("image_data") != "", when(is_base64, "embedded").otherwise("invalid"))
        .when(is_ipfs & ((content_id == "") | content_id.contains("/")), "invalid")
        .when(col("image") != "", "url")
        .otherwise("missing")
    )
    url = when(is_ipfs, concat(lit(gateway), content_id)).otherwise(col("image"))
    return (
        get_latest_parsed(masters, "image", "image_data")
        .withColumn("kind", kind)
        .withColumn("content", when(col("kind") == "embedded", unbase64(encoded)))
        .select(
            "address",
            sha2("address", 256).alias("cache_key"),
            "kind",
            "content",
            media_type(col("content")).alias("media_type"),
            when(col("kind") == "url", url).alias("url"),
        )
    )


def media_type(content: Column) -> Column:
    """Detect an image's media type from its magic bytes."""
    return coalesce(
        *(
            when(startswith(content, lit(magic)), mime_type)
            for mime_type, magic in _SIGNATURES.items()
        ),
        when(content.isNotNull(), "application/octet-stream"),
    )
