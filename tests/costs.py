"""Figures from the events that the fixture `event_log` gathers."""


def get_task_metrics(events: list[dict]) -> list[dict]:
    return [event["Task Metrics"] for event in events if event.get("Task Metrics")]


def count_shuffled_records(events: list[dict]) -> int:
    return sum(
        t["Shuffle Write Metrics"]["Shuffle Records Written"]
        for t in get_task_metrics(events)
    )
