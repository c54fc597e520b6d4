"""Wrappers for JVM APIs that PySpark does not expose. No other module accesses the JVM directly."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that `explain("cost")` shows for `df`, without executing the query."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the input tables of `df`. Unlike the plan estimate, it is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes, negative if it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def quote_jdbc_identifier(spark: SparkSession, url: str, column: str) -> str:
    """Quote a column name using the JDBC dialect for `url`."""
    return (
        getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        .get(url)
        .quoteIdentifier(column)
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI using the session's Hadoop configuration."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`, on any file system that Spark can read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files whose paths match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
