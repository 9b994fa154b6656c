"""Jobs that write: what they leave behind, and that a second run repeats nothing."""

from tidemark.plans import capture, consumer


def test_captured_changes_reach_the_outbox(spark, sf001, scratch_dir):
    changes = capture.capture_changes(spark, sf001, scratch_dir + "/writes").count()
    queue = spark.read.parquet(scratch_dir + "/writes")
    assert changes == queue.count() == queue.select("id").distinct().count()
    captured = capture.capture_user_writes(spark, sf001, queue=scratch_dir + "/users")
    queue = spark.read.parquet(scratch_dir + "/users")
    assert {r.id for r in queue.collect()} == {r.write_id for r in captured.collect()} and queue.count() < changes
    changes = capture.capture_snapshot_diff(spark, sf001, scratch_dir + "/products").count()
    queue = spark.read.parquet(scratch_dir + "/products")
    assert changes == queue.count() == queue.select("id").distinct().count()
    assert {r.id >> 50 for r in queue.collect()} == {2}  # ids of a later snapshot are higher


def test_polling_sends_events_and_moves_the_cursor(spark, sf001, scratch_dir):
    polled = capture.poll_products(spark, sf001, scratch_dir + "/poll").collect()
    sent = spark.read.parquet(scratch_dir + "/poll/topics").orderBy("outbox_id").collect()
    times = {str(r.id): r.updated_at for r in polled}
    assert polled and {m.topic for m in sent} == {"products_changes_periodic"} and len({m.event_id for m in sent}) == len(polled)
    assert {m.key for m in sent} == set(times) and [times[m.key] for m in sent] == sorted(times.values())
    cursor = spark.read.parquet(scratch_dir + "/poll/sync_state").where("table_name = 'products'").first()
    assert cursor.last_sync_timestamp == max(times.values())


def test_messages_are_decoded_or_set_aside(spark, sf001, scratch_dir):
    decoded = consumer.decode_events(spark, sf001, scratch_dir + "/messages").count()
    parts = {r.decoded: r["count"] for r in spark.read.parquet(scratch_dir + "/messages").groupBy("decoded").count().collect()}
    aside = spark.read.parquet(scratch_dir + "/messages").where("decoded = 'false'")
    assert len(parts) == 2 and decoded + aside.count() == consumer.messages(spark, sf001).count()
    assert aside.where("topic is null or partition is null or offset is null").count() == 0
