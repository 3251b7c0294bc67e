import re

import pytest

import fixtures as fx
from cinerank.operators import events as E

KEYS = [
    ("catalog", "Long Night, The (2001)", "the long night"),
    ("catalog", "Café Noir (2010)", "caf noir"),
    ("catalog", 'Say "Hi", A (1988)', "a say hi"),
    ("catalog", "Storm, The (Tempête, La) (1990)", "storm the temp te la"),
    ("catalog", "東京 (1953)", ""),
    ("catalog", "Dark Water, les (1999) ", "les dark water"),
    ("page", "The Long Night (FILM)", "the long night"),
    ("page", "Harbor Lights (2019 American film)", "harbor lights"),
    ("page", "Harbor Lights (2019 French film)", "harbor lights 2019 french film"),
    ("page", "Untitled (American film) (film)", "untitled"),
    ("page", "Harbor Lights (1995) (film)", "harbor lights"),
]


def _messages(spark, payloads):
    import datetime as dt
    rows = [(i + 1, 0, "k", p, dt.datetime(2026, 11, 1, 0, 0, i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, topic_partition int, msg_key string, payload string, "
                                       "arrived_at timestamp")


def test_validation_and_routing(spark):
    # Invented topic payloads covering every classification.
    payloads = [
        '{"userId": 1, "movieId": 2, "rating": 4.5, "timestamp": 10, "event_type": "rating"}',
        '{"userId": 1, "movieId": 2, "rating": 4, "event_type": "rating", "source": "wikipedia"}',
        '{"movieId": 3, "event_type": "trending", "title": "X"}',
        '{"event_type": "trending"}',
        '{"userId": "1", "movieId": 2, "rating": 4.0}',
        '{"userId": 1, "movieId": 2.0, "rating": 4.0}',
        '{"userId": 1, "movieId": 2, "rating": null}',
        '{"userId": 1, "movieId": 2, "rating": 4.0, "event_type": "click"}',
        '{"userId": 1, "movieId": 2',
        '',
        None,
        '[1, 2]',
    ]
    msgs = _messages(spark, payloads)
    got = [(r.status, r.reason) for r in E.validate_feed_messages(msgs).orderBy("seq").collect()]
    assert got == [("rating", None), ("trending", None), ("trending", None), ("bad", "missing_field"),
                   ("bad", "missing_field"), ("bad", "missing_field"), ("bad", "missing_field"),
                   ("rating", None), ("bad", "unparsable"), ("bad", "unparsable"), ("bad", "unparsable"),
                   ("bad", "unparsable")]
    routes = dict((r.seq, r.route) for r in E.route_events(E.decode_messages(msgs)).collect())
    assert routes == {1: "rating", 2: "trending", 3: "trending", 4: "trending", 5: "rating", 6: "rating",
                      7: "rating", 8: "rating"}


def test_encoded_values_parse_back(spark):
    import json
    payloads = ['{"userId": 1, "movieId": 2, "rating": 4.5, "timestamp": 10, "event_type": "rating"}',
                '{"movieId": 3, "event_type": "trending", "source": "wikipedia", "title": "X"}']
    out = E.encode_events(E.decode_messages(_messages(spark, payloads))).orderBy("seq").collect()
    assert [r.msg_key for r in out] == ["1", "3"]
    assert json.loads(out[0].value) == {"userId": 1, "movieId": 2, "rating": 4.5, "timestamp": 10,
                                        "event_type": "rating"}
    assert json.loads(out[1].value) == {"movieId": 3, "title": "X", "event_type": "trending",
                                        "source": "wikipedia", "wiki_title": None, "wiki_user": None,
                                        "timestamp": None}


def test_wiki_source_without_type_is_trending(spark):
    msgs = _messages(spark, ['{"movieId": 4, "source": "wikipedia"}', '{"movieId": 4, "source": "Wikipedia"}',
                             '{"userId": 2, "movieId": 4, "rating": 3, "event_type": null}'])
    got = [(r.status, r.reason) for r in E.validate_feed_messages(msgs).orderBy("seq").collect()]
    assert got == [("trending", None), ("bad", "missing_field"), ("rating", None)]


def test_only_a_single_json_object_parses(spark):
    from cinerank.functions.json_fields import is_object, parse
    # Made-up payloads; all but the first two hold more than one object or are broken.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = [r.i for r in df.filter(is_object("t", parse("t"))).collect()]
    assert sorted(good) == [0, 1]
    repeated = spark.createDataFrame([('{"a":1,"a":2}',)], "t string")
    assert repeated.filter(is_object("t", parse("t"))).count() == 1
