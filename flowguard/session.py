"""SparkSession setup for command-line runs. Library functions work with any session."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "flowguard",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The launcher sets the master and resources unless specified."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
