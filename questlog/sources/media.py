"""Media files to timed segments, with a caller-supplied transcriber.

A *loader* is a picklable zero-argument callable returning a transcriber; the
transcriber maps ``(content: bytes, lang: str)`` to a list of ``{"start", "text"}``
segments and raises on failure. The loader runs once per Python worker, because
speech models are expensive to load, and a failing file only sets its ``error``.
Read media with ``spark.read.format("binaryFile")``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from questlog.schemas import SEGMENTS
from questlog.session import ship_package

Transcriber = Callable[[bytes, str], list]
Loader = Callable[[], Transcriber]

_LOADED: dict = {}


def _transcriber(loader: Loader, key: str) -> Transcriber:
    """The transcriber of this worker, loaded anew only when ``key`` changes."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = loader()
    return _LOADED[key]


class RecognizerJsonReader:
    """Reads recogniser output that was saved as JSON (``{"text", "segments", ...}``),
    such as the JSON a speech recogniser writes next to each recording, and
    returns its segments' ``start`` and ``text`` as stored."""

    def __call__(self, content: bytes, lang: str) -> list:
        if not content:
            raise ValueError("empty content")
        document = json.loads(content.decode("utf-8"))
        segments = document.get("segments") if isinstance(document, dict) else None
        if not isinstance(segments, list):
            raise ValueError("no segments array")
        out = []
        for segment in segments:
            start = segment.get("start") if isinstance(segment, dict) else None
            text = segment.get("text") if isinstance(segment, dict) else None
            out.append(
                {
                    "start": float(start) if isinstance(start, (int, float)) and not isinstance(start, bool) else None,
                    "text": text if isinstance(text, str) else None,
                }
            )
        return out

    def __repr__(self) -> str:
        return "RecognizerJsonReader()"


def recognizer_json_loader() -> Transcriber:
    return RecognizerJsonReader()


class WhisperLoader:
    """Loads an open-source Whisper model of the given size, once per worker.

    The ``whisper`` package and ffmpeg must be installed on the executors.
    """

    def __init__(self, model_size: str = "small"):
        self.model_size = model_size

    def __call__(self) -> Transcriber:
        import tempfile

        import whisper

        model = whisper.load_model(self.model_size)

        def transcribe(content: bytes, lang: str) -> list:
            with tempfile.NamedTemporaryFile(suffix=".media") as handle:
                handle.write(content)
                handle.flush()
                result = model.transcribe(handle.name, language=lang)
            return [{"start": float(s["start"]), "text": s["text"]} for s in result["segments"]]

        return transcribe

    def __repr__(self) -> str:
        return f"WhisperLoader({self.model_size!r})"


def media_transcribe(media: DataFrame, loader: Loader = recognizer_json_loader, lang: str = "it") -> DataFrame:
    """One row per media file: ``path``, ``segments`` (start and text) and ``error``."""
    ship_package(media.sparkSession)
    schema = StructType(
        [StructField("path", StringType()), StructField("segments", SEGMENTS), StructField("error", StringType())]
    )

    # Each task unpickles a loader of its own; what it was pickled from tells that it is the same.
    key = hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transcriber = _transcriber(loader, key)
        for batch in batches:
            segments, errors = [], []
            for content in batch["content"]:
                try:
                    segments.append(transcriber(bytes(content) if content is not None else b"", lang))
                    errors.append(None)
                except Exception as failure:
                    segments.append(None)
                    errors.append(f"{type(failure).__name__}: {failure}")
            yield pd.DataFrame({"path": batch["path"], "segments": segments, "error": errors})

    return media.select("path", "content").mapInPandas(run, schema)
