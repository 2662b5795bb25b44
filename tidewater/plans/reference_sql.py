"""Reference SQL for the jobs, used to test them against a second engine.

Each ``.sql`` file beside the operators and plans states one model or report
as a single SELECT over the raw tables and the models it names. ``statement``
prefixes the models it depends on as common table expressions, giving one
self-contained statement over the raw tables alone.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE / "sql", _HERE.parent / "operators" / "sql", _HERE.parent / "streaming" / "sql")

# Models each reference statement reads (raw tables are not listed).
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "int_vessel_schedules": ("stg_schedules", "stg_sections", "stg_ports", "stg_ships"),
    "int_reservation_combined": ("stg_reservation_details", "stg_reservations", "stg_schedules",
                                 "int_vessel_schedules", "stg_room_class_masters"),
    "int_daily_inventory_metrics": ("stg_inventories",),
    "date_diff_units": ("int_reservation_combined",),
    "inventory_reconciliation": ("stg_inventories", "stg_reservation_details"),
    "ship_rotation_conflicts": ("stg_schedules",),
    "ship_capacity_check": ("stg_ships", "stg_ship_room_classes"),
    "fare_audit": ("stg_reservation_details",),
    "fct_ticket_sales": ("stg_reservation_details", "stg_reservations", "stg_schedules",
                         "int_vessel_schedules", "stg_room_class_masters", "stg_routes"),
    "fct_voyage_performance": ("stg_schedules", "stg_sections", "stg_ports", "stg_ships",
                               "fct_ticket_sales", "stg_routes"),
    "dim_passengers": ("fct_ticket_sales", "passenger_master_clean"),
    "kpi_load_factor": ("fct_voyage_performance",),
    "kpi_lead_time": ("fct_ticket_sales",),
    "kpi_arpu": ("fct_ticket_sales",),
    "kpi_repeat_rate": ("dim_passengers",),
    "kpi_demographic_share": ("dim_passengers",),
    "kpi_member_ratio": ("fct_ticket_sales",),
    "kpi_load_by_slot": ("fct_voyage_performance",),
    "sales_summary": ("fct_ticket_sales",),
    "booking_curve": ("fct_ticket_sales",),
    "lapsed_new_customers": ("dim_passengers", "fct_ticket_sales"),
    "low_demand_slots": ("fct_voyage_performance",),
    "cohort_retention": ("fct_ticket_sales",),
    "daily_booking_trend": ("fct_ticket_sales",),
    "top_routes_monthly": ("fct_ticket_sales",),
    "top_passengers": ("dim_passengers",),
    "port_daily_traffic": ("int_reservation_combined",),
    "od_demand_matrix": ("int_reservation_combined",),
    "load_by_holiday": ("fct_voyage_performance",),
    "rfm_segments": ("dim_passengers",),
    "overbooking_report": ("stg_reservation_details", "stg_schedules", "stg_ship_room_classes"),
    "pickup_forecast": ("fct_ticket_sales",),
    "voyage_attendance": ("fct_ticket_sales", "fct_voyage_performance"),
    "campaign_cost_effectiveness": ("fct_ticket_sales",),
    "ship_rightsizing": ("fct_voyage_performance", "stg_ships"),
    "cabin_class_mix": ("fct_ticket_sales",),
    "ship_berth_utilization": ("stg_inventories", "stg_schedules"),
    "no_show_candidates": ("stg_reservations", "stg_reservation_details", "stg_schedules"),
    "seed_fare_type": ("stg_room_class_masters",),
    "stream_sailing_bookings": ("stg_reservation_details",),
    "stream_daily_revenue": ("stg_reservation_details", "stg_reservations"),
    "stream_sellout_times": ("stg_reservation_details", "stg_reservations", "stg_inventories"),
}


def body(name: str) -> str:
    """The SELECT of one model, as written."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8").strip().rstrip(";")
    raise KeyError(name)


def available() -> list[str]:
    """Names with a reference statement."""
    return sorted({p.stem for folder in _FOLDERS for p in folder.glob("*.sql")})


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS_ON.get(name, ()):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    deps: list[str] = []
    _order(name, deps)
    final = body(name)
    if not deps:
        return final
    ctes = ",\n".join(f"{d} AS (\n{body(d)}\n)" for d in deps)
    if final.lstrip().upper().startswith("WITH "):
        final = final.lstrip()[5:]
        return f"WITH {ctes},\n{final}"
    return f"WITH {ctes}\n{final}"
