"""Convert Spark paths to URIs that Python tasks can open with pyarrow."""

from urllib.parse import quote, urlencode, urlsplit

from pyspark.sql import SparkSession

from shelfcast.workspace import qualify_path

# Maps Hadoop file system schemes to their pyarrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def resolve_arrow_uri(spark: SparkSession, location: str) -> str:
    """Resolve `location` to a URI for ``pyarrow.fs.FileSystem.from_uri``. Fail fast on unsupported schemes.

    S3 URIs include the bucket's endpoint and region from the Spark configuration. Credentials are not
    forwarded: each executor resolves its own from its role or environment.
    """
    scheme, separator, rest = location.partition("://")
    if not separator or rest.startswith("/"):
        _arrow_scheme(scheme if separator else "file", location)
        scheme, host, path, *_ = urlsplit(qualify_path(spark, location))
    else:
        host, _, path = rest.partition("/")
        path = quote(f"/{path}")
    scheme = _arrow_scheme(scheme, location)
    if scheme.startswith("abfs"):
        host = host.replace(".blob.", ".dfs.")
    options = urlencode(_s3_options(spark, host)) if scheme == "s3" else ""
    return f"{scheme}://{host}{path}?{options}".removesuffix("?")


def _arrow_scheme(scheme: str, location: str) -> str:
    if scheme.lower() not in ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {location}. Use a folder on one of: {', '.join(ARROW_SCHEMES)}"
        )
    return ARROW_SCHEMES[scheme.lower()]


def _s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    def get_s3a_conf(name: str) -> str:
        keys = (f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")
        values = (
            spark.conf.get(key, None) or spark._jsc.hadoopConfiguration().get(key)
            for key in keys
        )
        return next(filter(None, values), "")

    protocol, _, endpoint = get_s3a_conf("endpoint").rpartition("://")
    options = {
        "region": get_s3a_conf("endpoint.region"),
        "endpoint_override": endpoint,
        "scheme": protocol,
    }
    return {name: value for name, value in options.items() if value}
