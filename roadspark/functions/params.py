"""Parsing of service-style filter parameters ('61,64', 'E,EV6', 'Hoved,Detaljert')."""

from __future__ import annotations

import re


def int_list(value: str | int | list) -> list[int]:
    """Comma-separated integers; white space around values is ignored."""
    if isinstance(value, int):
        return [value]
    items = value if isinstance(value, list) else str(value).split(",")
    out = []
    for item in items:
        text = str(item).strip()
        if text:
            out.append(int(text))
    return out


def text_list(value: str | list) -> list[str]:
    """Comma-separated values kept exactly (case and inner text unchanged)."""
    items = value if isinstance(value, list) else str(value).split(",")
    return [str(v).strip() for v in items if str(v).strip()]


_ROAD = re.compile(r"^([A-Za-zÆØÅæøå])([A-Za-zÆØÅæøå])(\d+)$")


def road_references(value: str | list) -> list[tuple[str, str | None, int | None]]:
    """Road-reference filter values as (category, phase, number).

    A one-letter value is a category alone ('E'); a longer value is category
    letter, phase letter and road number ('EV6'). Other values raise.
    """
    out = []
    for v in text_list(value):
        if len(v) == 1:
            out.append((v, None, None))
            continue
        m = _ROAD.match(v)
        if not m:
            raise ValueError(f"not a road reference: {v!r} (use 'E' or 'EV6')")
        out.append((m.group(1), m.group(2), int(m.group(3))))
    return out
