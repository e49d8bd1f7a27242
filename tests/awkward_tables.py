"""A full set of synthetic input tables in which nearly every value is an edge case."""

import random
from datetime import date, datetime
from pathlib import Path

from tests.support import write_parquet
from venuecast.sources.tables import INPUT_TABLES

NAN, INF = float("nan"), float("inf")
NAMES = [
    "",
    " ",
    "x",
    "None",
    "Casa Sol",
    "casa sol",
    " CASA  SOL\t",
    "Casa Sola",
    "Zeta",
    "álamo",
    "🍦 Polo",
    "￮",
    "a=b",
]
CITIES = ["Alba", "Alba", "alba", "", "Ñu 2", "a=b"]
CATEGORIES = [None, "None", "nan", "", " ", "B", "a", "é"]
MEMBERS = [None, 0, -1, 1, 1, 1, 2, 3, 4, 2**40]
TIMES = [
    *(
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 29, 6),
        datetime(2024, 3, 10, 2, 30),
    ),
    *(
        datetime(2024, 9, 30, 23, 59, 59, 999_999),
        datetime(2024, 10, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 1, 1, 22),
    ),
]
RAW_ID_STRINGS = [
    "1",
    "1.0",
    " 0001 ",
    "1e0",
    "2",
    "3",
    "4",
    "+5.",
    "9007199254740993",
    "9007199254740992.0",
    "7.5",
    "",
    None,
]

VALUE_POOLS = {
    "visit_history": {
        **dict.fromkeys(["diaid", "hora_inicio", "hora_fin"], TIMES),
        **dict.fromkeys(["id_persona", "id_establecimiento"], MEMBERS),
        **dict.fromkeys(
            ["estado_civil", "genero", "rol", "segmento_comercial"], CATEGORIES
        ),
        **dict.fromkeys(
            ["especialidad", "localizacion_externa", "zona", "region", "cadena"],
            CATEGORIES[1:],
        ),
        "monto": [None, NAN, INF, -1.0, -0.999, -250.0, 0.0, -0.0, 0.1, 0.1, 12.5, 1e6],
        "neteo_mensual": [0.0, -0.0],
        "neteo_diario": [0.1] * 9 + [-INF],
        "edad": [None, NAN, 0.0, 25.0, 25.5, 35.0, 55.0, 100.0, 100.5],
        "antiguedad_socio_unico": [-3, 0, 1, 1, 2, 125],
        "ciudad": CITIES,
        "establecimiento": NAMES,
    },
    "raw_transactions": {
        **dict.fromkeys(["id_persona", "id_establecimiento"], RAW_ID_STRINGS),
        **dict.fromkeys(
            ["hora_inicio", "hora_fin"],
            [None, "2:30", "23:59:59", " 0:00 ", "24:00", "7"],
        ),
        **dict.fromkeys(["especialidad", "localizacion_externa"], CATEGORIES),
        **dict.fromkeys(["neteo_mensual", "neteo_diario"], [None, NAN, INF, 0.0, 1.5]),
        "diaid": [
            None,
            "2025-03-09",
            " 20250309",
            "2025-02-29",
            "1500-01-01",
            "9999-12-31",
        ],
        "monto": [None, "", ".5", "-1.e2", "1e999", "12,50"],
        "load_date": [
            date(2024, 12, 30),
            date(2025, 3, 10),
            date(2025, 3, 11),
            date(2025, 3, 31),
        ],
    },
    "raw_members": {
        **dict.fromkeys(
            ["estado_civil", "genero", "rol", "segmento_comercial", "zona"], CATEGORIES
        ),
        "id_persona": RAW_ID_STRINGS,
        "edad": [None, NAN, 30.0],
        "antiguedad_socio_unico": [None, INF, -0.5, 1.9, 7.0, 125.0],
        "ciudad": [None, *CITIES],
        "region": [None],
    },
    "raw_establishments": {
        "id_establecimiento": RAW_ID_STRINGS,
        "cadena": CATEGORIES,
        "establecimiento": [None, "Zetas", *NAMES],
    },
    "alias_lines": {
        "line": [
            "",
            ":",
            "casa sol:Casa Sol ",
            "casa sola:casa sol",
            "zeta:",
            "x:a:b",
            "ZETA:no",
            "junk",
        ]
    },
    "rec_requests": {
        "received_at": TIMES[1:],
        "id_persona": [*MEMBERS, 99],
        "ciudad": [None, "Nowhere", *CITIES],
        "hora": [None, -1, 0, 2, 12, 23, 24],
        "k": [None, 0, 1, 2, 20, 21],
    },
    "request_bodies": {
        "received_at": TIMES[1:],
        "body": [None, "{", '{"id_persona": 1, "ciudad": "", "hora": 0}'],
    },
}
N_ROWS = {"visit_history": 400, "raw_transactions": 200, "rec_requests": 150}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write Parquet tables with each column sampled from its edge-case pool, and return the output directory."""
    rng = random.Random(seed)
    tables = {
        name: [
            {
                INPUT_TABLES[name].names[0]: row_index - 5,
                **{column: rng.choice(pool) for column, pool in pools.items()},
            }
            for row_index in range(N_ROWS.get(name, 20))
        ]
        for name, pools in VALUE_POOLS.items()
    }
    tables["rec_requests"] += tables["rec_requests"][::4]
    tables["opening_hours"] = [
        {
            "establecimiento": name,
            "open_hour": rng.choice([0, 2, 23]),
            "close_hour": rng.choice([2, 12, 24]),
        }
        for name in NAMES[::2]
    ]
    inputs = [
        "bias",
        "hora",
        "dia_semana",
        "log_monto",
        "edad",
        "ciudad=",
        "ciudad=a=b",
        "segmento_comercial=None",
        "ghost",
    ]
    layers = {
        1: (inputs, ["h1", "h2", "h3"]),
        2: (["bias", "h1", "h2", "ghost"], NAMES[1:]),
        3: (["h1"], ["no class"]),
    }
    tables["model_weights"] = [
        {
            "layer": layer,
            "from_unit": source,
            "to_unit": target,
            "weight": rng.choice([NAN, *[rng.gauss(0, 9)] * 5]),
        }
        for layer, (sources, targets) in layers.items()
        for source in sources
        for target in targets
    ]
    timestamps = [
        "",
        "_20240310_023000",
        "_2024-03_10",
        "_20240230",
        "_2024-0310",
        "_20240310_990000",
    ]
    object_keys = [
        f"{prefix}{name}{timestamp}{suffix}"
        for prefix in (
            "",
            "/",
            "a/runs/latest/",
            "a/runs/2024-01-01/",
            "b/x/runs/",
            "🍦/",
        )
        for name, suffix in (
            ("df_sampled", ".parquet"),
            ("df_features", "_metrics.json"),
        )
        for timestamp in rng.sample(timestamps, 3)
    ]
    tables["store_listing"] = [
        {
            "object_key": key,
            "modified_at": rng.choice(TIMES[1:]),
            "size_bytes": len(key),
        }
        for key in object_keys
    ]
    for name, records in tables.items():
        write_parquet(output_dir / f"{name}.parquet", records, INPUT_TABLES[name])
    return str(output_dir)
