"""Pure-Python reference implementation of catalog response parsing."""

import json
import re
from collections.abc import Iterator


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_braced_text(body: str | None) -> str:
    body = body or ""
    return body[body.index("{") : body.rfind("}") + 1] if "{" in body else ""


def parse_result(text: str | None) -> dict | None:
    payload = parse_json_object(text) or {}
    return payload.get("result") or {} if payload.get("success") is True else None


def iter_json_results(
    responses: list[dict], endpoint: str
) -> Iterator[tuple[int, dict]]:
    for response in responses:
        if (
            response["endpoint"] == endpoint
            and "json" in (response["content_type"] or "").lower()
        ):
            yield response["request_id"], parse_result(response["body"]) or {}


def iter_valid_responses(responses: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each successful ``package`` response with its resources, oldest first."""
    for response in sorted(
        responses, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        result = parse_result(extract_braced_text(response["body"]))
        if response["endpoint"] == "package" and result is not None:
            yield response, [
                resource or {} for resource in result.get("resources") or []
            ]


def index_by_period(resources: list[dict]) -> dict[str, dict]:
    def extract_period(name: str) -> str:
        return next(
            iter(re.findall(r"20\d\d(?:[-_]20\d\d)?", name, re.ASCII)),
            "_".join(name.split(" ")),
        )

    return {
        extract_period(resource.get("name") or ""): resource for resource in resources
    }
