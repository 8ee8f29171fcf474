"""Tests for the message delivery reports, with hand-computed expected values. Local midnight is 03:00 UTC."""

from datetime import date

from tests.compare import rows
from tests.tables import at, document, make_change_event, make_log_entry


def test_delivery_rates_count_message_once_on_first_send_day_with_best_outcome(
    shop, run
):
    history = [
        ("2025-03-01 02:59", "failed", "recovered"),
        ("2025-03-01 12:00", "delivered", "recovered"),
        ("2025-02-28 12:00", "failed", "lost"),
        ("2025-02-28 12:00", "failed", "lost"),
        ("2025-02-28 12:00", "Delivered", "misspelt"),
        ("2025-02-28 12:00", None, "silent"),
        ("2025-03-01 03:00", "delivered", "next day"),
        ("2025-02-28 12:00", "delivered", None),
        (None, "delivered", "undated"),
    ]
    shop.add(message_history=[make_log_entry(1, "loyalty", *row) for row in history])
    count_columns = "n_messages", "n_delivered", "n_failed", "n_open", "n_recovered"
    assert rows(run("delivery_rates"), "send_day", *count_columns, "delivery_rate") == [
        (date(2025, 2, 28), 4, 1, 1, 2, 1, 0.25),
        (date(2025, 3, 1), 1, 1, 0, 0, 0, 1.0),
    ]


def test_status_transitions_flag_backwards_only_between_ordered_statuses(shop, run):
    def make_status_update(message_id, from_status, to_status):
        metadata = {"message_id": message_id, "source": "status-update"}
        return make_log_entry(
            1,
            "loyalty",
            "2025-03-01",
            to_status,
            previous_status=from_status,
            metadata=metadata,
        )

    transitions = [(message_id, "sent", "delivered") for message_id in "aab"]
    transitions += [
        ("c", "sent", "pending"),
        ("d", "sent", "failed"),
        ("e", None, "sent"),
        (None, "sent", "failed"),
    ]
    create_entry = make_log_entry(1, "loyalty", "2025-03-01", "sent", "f")
    shop.add(
        message_history=[
            create_entry,
            *(make_status_update(*transition) for transition in transitions),
        ]
    )
    assert rows(
        run("status_transitions"),
        "from_status",
        "to_status",
        "n_messages",
        "share",
        "backwards",
    ) == [
        ("", "sent", 1, 1.0, False),
        ("sent", "delivered", 2, 0.5, False),
        ("sent", "failed", 1, 0.25, False),
        ("sent", "pending", 1, 0.25, True),
    ]


def test_status_timeline_allows_zero_length_intervals_and_recurring_statuses(shop, run):
    ten_am, eleven_am, noon, one_pm = (
        at(f"2025-03-01 {hour}:00") for hour in (10, 11, 12, 13)
    )
    states = [
        (ten_am, "sent"),
        (eleven_am, "sent"),
        (noon, "failed"),
        (noon, "delivered"),
        (None, "pending"),
    ]
    shop.add(
        message_history=[make_log_entry(1, "loyalty", *state, "m") for state in states]
    )
    shop.add(
        message_history=[
            make_log_entry(1, "loyalty", ten_am, "sent", "m", updated_at=one_pm)
        ]
    )
    assert rows(
        run("message_status_timeline"), "seq", "status", "valid_from", "valid_to"
    ) == [
        (1, "sent", ten_am, noon),
        (2, "delivered", noon, noon),
        (3, "failed", noon, one_pm),
        (4, "sent", one_pm, None),
    ]


def test_feed_report_assigns_one_outcome_per_event_and_flags_delays_over_one_hour(
    shop, run
):
    shop.add(
        message_feed=[
            *[make_change_event(1, "create", after=document())] * 2,
            make_change_event(2, "delete", before=document()),
            make_change_event(3, "update", document(None), document(None)),
            make_change_event(4, "create", after=document(customer_id=None)),
            make_change_event(
                5,
                "update",
                document(),
                document("delivered"),
                received_at=at("2025-03-14 13:00:00.000001"),
            ),
            make_change_event(
                6, "create", after=document(), received_at=at("2025-03-14 13:00")
            ),
        ]
    )
    count_columns = (
        "n_rows",
        "n_events",
        "n_ignored",
        "n_unchanged",
        "n_recorded",
        "n_rejected",
        "n_late",
    )
    assert rows(run("feed_outcome_report"), "received_day", *count_columns) == [
        (date(2025, 3, 14), 7, 6, 1, 1, 3, 1, 1)
    ]
