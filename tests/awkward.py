"""A small market dataset covering edge cases. All data, including the corrupted text, is synthetic."""

import random
import struct
from datetime import datetime
from math import inf, nan

# POI categories by role and group.
TAXONOMY = {
    ("competitor", "food"): "bakery cafe restaurant",
    ("competitor", "hospitality"): "accommodation hotel resort",
    ("competitor", "liquor"): "bar",
    ("competitor", "retail"): "convenience_store grocery_store supermarket",
    (
        "driver",
        "athletic",
    ): "cricket_ground gym sports_and_recreation_venue sports_club_and_league stadium_arena",
    ("driver", "health"): "hospital",
    ("driver", "leisure"): "beach national_park park playground",
    ("driver", "nightlife"): "liquor_store",
    (
        "driver",
        "religious",
    ): "buddhist_temple catholic_church church_cathedral hindu_temple mosque",
    ("driver", "tourist"): "landmark_and_historical_building",
    ("driver", "transit"): "bus_station gas_station train_station transportation",
    (
        "driver",
        "youth",
    ): "college_university education educational_services preschool school",
}
CATEGORIES = [name for names in TAXONOMY.values() for name in names.split()]
OUTLETS = [f"OUT_{number:05d}" for number in range(1, 61)]
UPLOADED_AT = datetime(2025, 7, 1, 0, 30)


def build_edge_case_tables():
    rng = random.Random(7)
    sales = _generate_sales_rows(rng)
    return {
        "transactions_history": sales,
        "outlet_master": _add_line_numbers(_generate_outlet_master_rows(rng)),
        "outlet_coordinates": _add_line_numbers(_generate_coordinate_rows(rng)),
        "poi_raw": _add_line_numbers(_places(rng)),
        "poi_taxonomy": [
            (name, *role_and_group)
            for role_and_group, names in TAXONOMY.items()
            for name in names.split()
        ],
        "distributor_seasonality": _add_line_numbers(_build_seasonality_rows()),
        "holiday_list": _add_line_numbers(_build_holiday_rows()),
        "map_places": _build_map_place_rows(),
        "export_lines": _add_line_numbers(_build_export_lines(sales)),
    }


def _add_line_numbers(rows):
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]


def _generate_sales_rows(rng):
    lines = []
    for outlet_index, outlet in enumerate(OUTLETS[:-3]):
        distributor = ("DIST_W_01", "DIST_W_02", "DIST_W_01", "DIST_NW_01")[
            outlet_index % 4
        ]
        volume_scale = rng.choice([4, 40, 400, 4000])
        for sku in rng.sample(
            ["SKU_01", "SKU_02", "SKU_03", "SKU_04"], rng.randint(2, 4)
        ):
            for month in range(1, 2 if outlet_index == 9 else 8):
                volume = (
                    volume_scale
                    if outlet_index % 5 == 0
                    else rng.randint(1, 2 * volume_scale)
                ) / 4
                lines.append(
                    (outlet, 2025, month, distributor, sku, volume, volume * 250)
                )
    base_row = ("OUT_00002", 2025, 3, "DIST_W_02", "SKU_01", 5.0, 10.0)
    edge_values_by_col = {
        0: [
            None,
            "",
            " \t",
            "out_00002",
            "OUT_00002\n",
            "OUT_٠٠٠٠٢",
            "OUT_99999",
            "OUT_1",
        ],
        1: [None, 0, -4, 2024],
        2: [None, 0, -1],
        3: [None, "DIST_E_01", "DIST_S_01"],
        4: [None, "SKU_001"],
        5: [None, nan, inf, -inf, 0.0, -0.0, -5.0, 10000.0, -10000.25],
        6: [None, nan],
    }
    lines += [
        (*base_row[:i], value, *base_row[i + 1 :])
        for i, values in edge_values_by_col.items()
        for value in values
    ] * 2
    lines += [base_row] * 500
    lines.append(("OUT_00003", 2025, 7, "DIST_W_03", "SKU_01", 1.0, 1.0))
    lines.append(("OUT_00004", 2024, 13, "DIST_C_01", "SKU_01", 1.0, 1.0))
    lines += [
        ("OUT_00059", 2025, month, "DIST_W_01", "SKU_09", volume, 1.0)
        for month, volume in ((1, 8.0), (2, -8.0))
    ]
    lines += [
        ("OUT_00060", 2025, month, "DIST_W_01", "SKU_09", -9000.0 + month, 1.0)
        for month in (1, 2)
    ]
    rng.shuffle(lines)
    return [(*line, UPLOADED_AT) for line in lines]


def _generate_outlet_master_rows(rng):
    edge_cases = [
        ("OUT_00001", "\tsmall ", None, " Grocry\t"),
        ("OUT_00002", "nan", 1, "Bakry"),
        ("OUT_00003", "Large", -2, "Hotel"),
        ("OUT_00004", "", 1, "nan"),
        (None, None, None, None),
        (None, "Small", 0, " "),
        ("OUT_1", "Huge", 0, "Kiosk"),
    ]
    return edge_cases + [
        (outlet, "Small", rng.randint(0, 4), rng.choice(["Grocery", "Kiosk"]))
        for outlet in OUTLETS
    ]


def _generate_coordinate_rows(rng):
    edge_cases = [
        ("OUT_00005", 80.0, 7.0),
        ("OUT_00006", nan, 80.0),
        ("OUT_00007", 5.9, 81.9),
        (None, None, 80.0),
        (" ", 0.0, 0.0),
    ]
    colocated = [(outlet, 7.0, 80.0) for outlet in OUTLETS[20:40]]
    return (
        edge_cases
        + colocated
        + [
            (outlet, rng.gauss(7, 0.012), rng.gauss(80, 0.012))
            for outlet in OUTLETS[1:]
        ]
    )


def _places(rng):
    edge_cases = [
        ("twice", "First", None, 80.0, 7.0),
        ("twice", "Second", "school", 80.0, 7.0),
        (None, 'With "quotes"\nand a break', "gym", 80.0, 7.0),
        ("lost", None, "gym", nan, inf),
        ("far", None, "gym", 1e150, -1e150),
        ("other", None, "School", 80.0, 7.0),
    ]
    colocated = [(f"stall{number}", None, "cafe", 80.0, 7.0) for number in range(60)]
    clustered = [
        (
            f"class{number}",
            None,
            "school",
            rng.gauss(80.015, 0.003),
            rng.gauss(7.01, 0.003),
        )
        for number in range(90)
    ]
    scattered = [
        (name, name, name, rng.gauss(79.995, 0.005), rng.gauss(6.995, 0.005))
        for name in CATEGORIES
    ]
    return (
        edge_cases
        + colocated
        + clustered
        + scattered
        + [("class0", "Moved", "bar", 80.02, 7.0)]
    )


def _build_seasonality_rows():
    return [
        ("DIST_W_01", 2025, 1, "favorable"),
        ("DIST_W_01", 2025, 1, "Favorable"),
        ("DIST_W_01", 2025, 2, "Favorable"),
        ("DIST_W_02", 2026, 1, "Favorable"),
        ("DIST_W_02", 2025, 3, "Un-Favorable"),
        ("DIST_W_2", 2022, 13, ""),
        (None, None, None, None),
        (None, None, None, "Moderate"),
    ]


def _build_holiday_rows():
    valid_dates = [
        "2025-03-01T00:00:00Z",
        "2025-03-01",
        "2025-03-31T23:00:00-08:00",
        "2026-01-14",
    ]
    invalid_dates = ["2025-02-30", "2025-3-1", "", None]
    labels = [("Feast", "Public"), ("feast", "Bank"), (" ", None)]
    return [(date, *label) for date in valid_dates + invalid_dates for label in labels]


def _build_map_place_rows():
    point = struct.pack("<BIdd", 1, 1, 80.123456789, -7.5)
    big_endian = struct.pack(">BIdd", 0, 1, 79.5, 9.9)
    non_point = struct.pack("<BIdd", 1, 2, 1.0, 1.0)
    geometries = [point, point, big_endian, point[:20], non_point, None]

    def make_place(geometry=point, category="gym", xmin=79.5, names=None):
        return (
            "id",
            names,
            {"primary": category, "alternate": ["gym"]},
            {"xmin": xmin, "ymin": 9.9},
            geometry,
        )

    edge_cases = [
        make_place(category="Gym"),
        make_place(category=None),
        make_place(xmin=79.49),
        make_place(xmin=nan),
        (None,) * 5,
    ]
    return (
        [make_place(geometry, names={"primary": "Näme"}) for geometry in geometries]
        + [make_place()]
        + edge_cases
    )


def _build_export_lines(sales):
    retry_line = next(line for line in sales if line[0] == "OUT_00011")
    lines_by_dataset = {
        "transactions": [
            ",".join(map(str, retry_line[:7])),
            *["OUT_00002,2025,3,DIST_W_02,SKU_01,-1.5e0,.5\r"] * 2,
            '"OUT_00012","+2025",09,"DIST_W_01",SKU_07,3.,"7"',
            "OUT_77777,2025,9,DIST_W_01,SKU_07,3,7",
            ',"",,,,,',
            "OUT_00012,32768,9,DIST_W_01,SKU_07,3,7",
            "OUT_00012,2025,9,DIST_W_01,SKU_07,NaN,7",
            'OUT_00012,2025,9,"DIST_W_01,SKU_07,3,7',
            "END OF REPORT",
            "\r",
            None,
        ],
        "outlet_master": [
            "OUT_00003,,5,",
            "OUT_00003,Medium,,",
            'OUT_70000,,,"A ""B"", C"',
            "OUT_00009,Small,,",
            ",Large,1,Kiosk",
            "OUT_00010,Large,128,",
        ],
        "holiday_list": [],
        "unknown": ["a,b"],
    }
    return [
        (dataset, f"{dataset}/000000.csv", line_number, text)
        for dataset, lines in lines_by_dataset.items()
        for line_number, text in enumerate(["﻿header", *lines], start=1)
    ]
