"""Send live alerts to a recipient and log the delivery status of each."""

import functools
import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession

from flowguard.functions.records import format_alert_message, is_flagged
from flowguard.models.store import get_model_layout, load_model
from flowguard.sources import files
from flowguard.streaming.job import DeduplicatedStreamJob, Stream

SENT, FAILED = "sent", "failed"
MAX_ATTEMPTS = 3

# Called with a message ID and its alert text. Raises if delivery fails.
Sender = Callable[[int, str], object]

_SEND_RESULT_SCHEMA = pa.schema(
    {"status": pa.string(), "attempts": pa.int32(), "last_error": pa.string()}
)
_DELIVERY_LOG_SCHEMA = (
    "message_id bigint, sensor_id bigint, message string, "
    "status string, attempts int, last_error string"
)


class SpoolSender:
    """Sender that writes alerts as JSON Lines to a shared spool folder for a relay to consume.

    Each task writes one file. The folder's file system must be accessible to PyArrow.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        files.make_folder(spark, folder)
        self.folder = folder
        self._uri = files.get_qualified_uri(spark, folder)
        self._file = None

    def __enter__(self) -> "SpoolSender":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None

    def __call__(self, message_id: int, text: str) -> None:
        if self._file is None:
            file_system, path = FileSystem.from_uri(self._uri)
            self._file = file_system.open_output_stream(
                f"{path}/{uuid.uuid4().hex}.json"
            )
        self._file.write(
            f"{json.dumps({'message_id': message_id, 'text': text})}\n".encode()
        )

    def accepted(self, spark: SparkSession) -> DataFrame:
        """Return the ``message_id`` and ``text`` of every spooled alert, including duplicates."""
        return spark.read.schema("message_id bigint, text string").json(self.folder)


def _send_with_retries(
    sender: Sender, message_id: int, text: str, max_tries: int, pause: float
) -> tuple:
    """Send an alert with exponential backoff and return ``(status, attempts, last_error)``."""
    last_error = None
    for attempt in range(1, max_tries + 1):
        try:
            sender(message_id, text)
        except Exception as exc:
            last_error = repr(exc)
        else:
            return SENT, attempt, last_error
        if attempt < max_tries:
            time.sleep(pause * 2 ** (attempt - 1))
    return FAILED, max_tries, last_error


def _send_batches(
    batches: Iterator[pa.RecordBatch], sender: Sender, max_tries: int, pause: float
) -> Iterator[pa.RecordBatch]:
    with sender if isinstance(sender, AbstractContextManager) else nullcontext():
        for batch in batches:
            alerts = zip(batch["message_id"].to_pylist(), batch["message"].to_pylist())
            results = [
                _send_with_retries(sender, *alert, max_tries, pause) for alert in alerts
            ]
            for index, field in enumerate(_SEND_RESULT_SCHEMA):
                values = pa.array([result[index] for result in results], field.type)
                batch = batch.append_column(field, values)
            yield batch


class AlertDispatcher(DeduplicatedStreamJob):
    """Sends one alert per message flagged by a saved model and logs it to ``<output>/deliveries``.

    ``sender`` runs on the executors, so alerts are sent in parallel and never pass through the
    driver. It must be picklable. If it is a context manager, each task enters it once, for example
    to open a connection. Each alert is attempted up to ``max_tries`` times, with exponential backoff
    starting at ``pause`` seconds. An alert that exhausts its retries is logged as 'failed' with its
    text and last error, and does not prevent other alerts from being sent.

    A batch's results are committed atomically, and logged alerts are never resent. Alerts not yet
    logged are resent after a crash, so recipients should deduplicate by message ID.
    """

    columns = ("message",)

    def __init__(
        self,
        stream: Stream,
        model_path: str,
        sender: Sender,
        max_tries: int = MAX_ATTEMPTS,
        pause: float = 0.0,
        template: str | None = None,
    ) -> None:
        if max_tries < 1:
            raise ValueError("an alert needs at least one try")
        self.model = load_model(stream.spark, model_path)
        super().__init__(stream)
        self.layout = get_model_layout(self.model)
        self.template = template
        self.log = self.log_table("deliveries", _DELIVERY_LOG_SCHEMA)
        self._send = functools.partial(
            _send_batches, sender=sender, max_tries=max_tries, pause=pause
        )

    def enrich(self, records_df: DataFrame) -> DataFrame:
        message = format_alert_message(self.template, self.layout)
        return self.model.transform(records_df).withColumn("message", message)

    def wanted(self) -> Column:
        return is_flagged()

    def store(self, messages_df: DataFrame, batch_id: int) -> None:
        # The log table evaluates this plan only once, and skips it if the batch is already committed.
        alerts_df = messages_df.select("message_id", "sensor_id", "message")
        self.log.append(
            alerts_df.mapInArrow(self._send, _DELIVERY_LOG_SCHEMA), batch_id
        )

    def result(self) -> DataFrame:
        return self.log.read()
