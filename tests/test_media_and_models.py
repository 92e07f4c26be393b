import json
import os

from questlog.models import HttpMessagesModel
from questlog.operators.transcribe import clip_range, segments_to_utterances
from questlog.sources.media import media_transcribe


def _recordings(spark):
    # Made-up recogniser output, plus broken contents.
    good = json.dumps(
        {"text": "x", "segments": [
            {"id": 0, "start": 1.9, "end": 3.0, "text": " 　 "},
            {"id": 1, "start": 160.9, "end": 170.0, "text": "\t prova di furtività 12\n"},
            {"id": 2, "start": 400.0, "text": " ancora"},
        ]},
        ensure_ascii=False,
    ).encode("utf-8")
    rows = [("/media/s1/rec-01.mp3", good), ("/media/s2/rec-01.mp3", b"\x00\xffjunk"), ("/media/s3/rec-01.mp3", b""),
            ("/media/s4/rec-01.mp3", b'{"text": "no segments"}')]
    return spark.createDataFrame(rows, "path string, content binary")


def test_media_transcribe_isolates_bad_files(spark):
    out = {r.path: r for r in media_transcribe(_recordings(spark)).collect()}
    assert [s.start for s in out["/media/s1/rec-01.mp3"].segments] == [1.9, 160.9, 400.0]
    assert out["/media/s1/rec-01.mp3"].error is None
    for bad in ("/media/s2/rec-01.mp3", "/media/s3/rec-01.mp3", "/media/s4/rec-01.mp3"):
        assert out[bad].segments is None and out[bad].error


def test_segments_to_utterances_and_clip(spark):
    utterances = segments_to_utterances(media_transcribe(_recordings(spark)))
    got = [(r.position, r.session_id, r.t, r.text) for r in utterances.orderBy("position").collect()]
    assert got == [(1, "s1", "00:02:40", "prova di furtività 12"), (2, "s1", "00:06:40", "ancora")]
    requests = spark.createDataFrame(
        [(1, "/media/s1/rec-01.mp3", "02:00", "00:06:40"), (2, "/media/s1/rec-01.mp3", None, ""),
         (3, "/media/s1/rec-01.mp3", "bad", None), (4, "/media/s1/rec-01.mp3", "00:10:00", "00:01:00")],
        "request_id long, source string, clip_start string, clip_end string",
    )
    clipped = sorted((r.request_id, r.position, r.t) for r in clip_range(utterances, requests).collect())
    assert clipped == [(1, 1, "00:00:40"), (2, 1, "00:02:40"), (2, 2, "00:06:40")]


def test_http_model_builds_the_request():
    sent = {}

    def transport(url, body, headers, timeout):
        sent.update(url=url, body=json.loads(body), headers=headers, timeout=timeout)
        return json.dumps({"content": [{"type": "text", "text": '{"is_game_event": false}'}]}).encode()

    model = HttpMessagesModel(url="https://models.example/v1/messages", model="small-model", transport=transport)
    reply = model({"system": "istruzioni", "user": "riga", "text": "t", "context": []})
    assert reply == '{"is_game_event": false}'
    assert sent["body"] == {"model": "small-model", "max_tokens": 400, "system": "istruzioni",
                            "messages": [{"role": "user", "content": "riga"}]}
    assert sent["timeout"] == 30.0 and sent["headers"]["content-type"] == "application/json"


def test_a_transcriber_loads_once_per_worker(spark, scratch):
    log = os.path.join(scratch, "loads")

    def loader():
        with open(log, "a") as out:
            out.write(f"{os.getpid()}\n")
        return lambda content, lang: [{"start": 0.0, "text": "ciao"}]

    # Made-up contents, spread over more tasks than there are workers.
    files = spark.range(40).selectExpr("cast(id AS string) AS path", "cast('x' AS binary) AS content").repartition(20)
    assert media_transcribe(files, loader).filter("error IS NULL").count() == 40
    with open(log) as lines:
        workers = lines.read().split()
    assert len(workers) == len(set(workers))
