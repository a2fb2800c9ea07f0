"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from paygauge.schemas import TABLE_SCHEMAS
from tests.compare import create_arrow_table

SCALABLE_TABLES = (
    "vacancy",
    "vacancy_roles",
    "vacancy_updates",
    "split_rows",
    "scored_rows",
    "run_metrics",
    "run_params",
)

_FRAGMENTS = [
    *(
        "abc",
        "Cab",
        "баба",
        "АБ",
        "b2",
        "the",
        "и",
        "ёж",
        "café",
        "İb",
        "K",
        "ΑΣ",
        "quota",
        "ququotot",
    ),
    *(
        "<p>",
        "</li><li>",
        "<",
        ">",
        "<b\nk>",
        "<b\rk>",
        "&quot;",
        "http://a.b/c",
        "HTTPS://",
        "ht<i>tp://x",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        " ",
        "\x1f",
        "\x85",
        "​",
        "\x00",
    ),
    *('"', "\\", ",", "#", "'", "🚀", "null", "NaN"),
]
_DATES = [
    *(
        "2024-12-31T23:59:59-0500",
        "2025-01-01T00:00:00+0300",
        "2025-01-01",
        "2024-10-01 08:00",
        "2024-09-30x",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "2024-1-5T09:00",
        " 2024-05-05",
        "17.05.2024",
        "２０２４-01-01",
    ),
    *("1500-03-01", "0000-01-01", "9999-12-31", "2024-06", "", None),
]
_SALARIES = [
    *(
        "400 BYR",
        "10000 BYR",
        "400.01 BYR",
        "2000-1000 BYR",
        "500-500 USD",
        "1.5e3 BYR",
        "1E+3 EUR",
        "0 BYR",
    ),
    *(
        "100000 RUR",
        "5000000 KZT",
        "\xa0900 BYR\n",
        "900\x1fBYR",
        "99999999999999999999 USD",
        "900 BYR​",
    ),
    *(
        "500 GBP",
        "500 usd",
        "500- USD",
        "-500 USD",
        "1-2-3 USD",
        "1 000 USD",
        "900d BYR",
        "1e-3 BYR",
        "nan BYR",
    ),
    *(
        "9_00 BYR",
        ".5 BYR",
        "900",
        "",
        " ",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
]
_LABELS = {
    "experience": ["none", "junior", "", "junior"],
    "employment": ["full", "Full", 'part "time", it\'s\\'],
    "role": [f"role {code}" for code in range(174)],
}
_WORD_PIECES = [
    *("[SEP]", "a", "ab", "abc", "b", "c", "ба", "а", "[UNK]", "🚀", "[CLS]"),
    *("##a", "##b", "##bc", "##cd", "##2", "##ба", "##б", "##🚀", "[PAD]"),
]
_WORDS = [
    "a",
    "abc",
    "abcd",
    "cab",
    "баба",
    "b2",
    "Ab",
    "x",
    "##b",
    "[PAD]",
    "a\tb",
    "",
    "a" * 100,
    "🚀" * 101,
]
_NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseTableBuilder:
    """Build all test tables with skewed keys: one hot key accounts for about a third of each table's rows."""

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)
        self.normal = np.random.default_rng(seed).normal
        self.ids = [2**63 - 1, -(2**63), 0, *range(2**40, 2**40 + 400)]

    def build(self) -> dict[str, list[tuple]]:
        hot_key_vacancy = (
            self.ids[0],
            "2024-11-30",
            "abc <b>cab</b>",
            "b2",
            "full",
            "none",
            "1500 BYR",
        )
        return {
            "vacancy": [
                hot_key_vacancy,
                *((vacancy_id, *self._posting()) for vacancy_id in self.ids[1:-30]),
            ],
            "vacancy_roles": [self._link() for _ in range(900)],
            "job_role": list(
                enumerate(
                    ["role 5", "role 5", "role 173", "Role 5", None, "", "role 0"],
                    start=1,
                )
            ),
            "vacancy_updates": self._repeated(
                [
                    (
                        fetch_id,
                        self._instant(),
                        self._hot(self.ids[-90:]),
                        *self._posting(),
                    )
                    for fetch_id in range(-20, 160)
                ]
            ),
            "feature_labels": list(_LABELS.items()),
            "stop_words": [
                ("the", "en"),
                ("the", "ru"),
                ("a", "en"),
                ("и", "ru"),
                ("it's", "en"),
                ("Cab", "en"),
            ],
            "split_rows": [
                (row_id, *self._prepared_row())
                for row_id in self.random.sample(range(-500, 900), 700)
            ],
            "word_pieces": [
                (2**33 - 3 * index, piece, self._floats(256))
                for index, piece in enumerate(_WORD_PIECES)
            ],
            "head_checkpoints": [self._checkpoint(epoch) for epoch in (4, 30, -1)],
            "scored_rows": self._repeated([self._score() for _ in range(900)])
            + self._degenerate_runs(),
            "run_metrics": self._repeated([self._metric() for _ in range(900)]),
            "run_params": self._repeated(self._params()),
            "encoder_pieces": [
                (7 * index - 20, piece, self._floats(12))
                for index, piece in enumerate(_WORD_PIECES)
            ],
            "encoder_input": [(5, self._floats(256, 12), *self._floats(2, 12))],
            "encoder_layers": [
                self._layer(*layer_spec)
                for layer_spec in ((9, 3, 7), (-2, 1, 20), (4, 2, 7))
            ],
        }

    def _mostly(
        self, default: object, alternatives: list, default_probability: float = 0.85
    ) -> object:
        return (
            default
            if self.random.random() < default_probability
            else self.random.choice(alternatives)
        )

    def _hot(self, keys: list) -> object:
        return self._mostly(keys[0], keys, 1 / 3)

    def _repeated(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def _floats(self, *shape: int, spread: float = 0.5) -> list:
        return self.normal(0, spread, shape).tolist()

    def _instant(self) -> dt.datetime:
        return dt.datetime(2025, 7, 1, 23, 59, 59, tzinfo=dt.UTC) + dt.timedelta(
            seconds=self.random.randrange(3)
        )

    def _html(self) -> str | None:
        text = "".join(self.random.choices(_FRAGMENTS, k=self.random.randint(1, 25)))
        return self._mostly(text, [None, "", " ", "<p></p>", "The"], 0.92)

    def _posting(self) -> tuple:
        day = dt.date(2023, 11, 1) + dt.timedelta(self.random.randrange(600))
        labels = (
            self._mostly(
                self.random.choice(_LABELS[name]), [None, "", "full ", "other"]
            )
            for name in ("employment", "experience")
        )
        salary = self._mostly(
            f"{self.random.randrange(5, 30) * 100} BYR", _SALARIES, 0.45
        )
        return (
            self._mostly(f"{day}T10:00:00+0300", _DATES, 0.7),
            self._html(),
            self._html(),
            *labels,
            salary,
        )

    def _link(self) -> tuple:
        vacancy_role = self.random.choice([*self.ids, None, None]), self.random.choice(
            [1, 1, 2, 3, 3, 7, 7, 4, 5, 6, 99, None]
        )
        return self._mostly(vacancy_role, [(self.ids[0], 3)], 2 / 3)

    def _codes(self) -> list:
        valid_codes = (
            self.random.randrange(4),
            self.random.randrange(3),
            self._hot([173, 0, 5, 17, 60]),
        )
        return [
            self._mostly(code, [None, -1, 174, 2**31 - 1], 0.95) for code in valid_codes
        ]

    def _prepared_row(self) -> tuple:
        texts = (
            self._mostly(
                " ".join(
                    self.random.choices(_WORDS, k=self.random.randint(1, max_words))
                ),
                [None, "", " "],
                0.95,
            )
            for max_words in (70, 4)
        )
        split = self._mostly(
            self.random.choice(["train", "val", "test"]), ["Train", "", "a/b=c%"], 0.97
        )
        salary = self._mostly(
            self.random.randrange(5, 30) * 100.0,
            [*_NULL_AND_NON_FINITE_VALUES, 0.0, -1.0],
            0.93,
        )
        return self._hot(self.ids), split, *texts, *self._codes(), salary

    def _checkpoint(self, epoch: int) -> tuple:
        bias, mean, scale, shift = self._floats(4, 64)
        variance = np.abs(self._floats(64)).tolist()
        return (
            epoch,
            self._floats(64, 181),
            bias,
            mean,
            variance,
            scale,
            shift,
            self._floats(320, spread=0.02),
            7.25,
        )

    def _layer(
        self, layer_number: int, num_heads: int, intermediate_size: int
    ) -> tuple:
        shapes = [*[(12, 12)] * 4, (intermediate_size, 12), (12, intermediate_size)]
        linear_params = (
            self._floats(*param_shape)
            for shape in shapes
            for param_shape in (shape, shape[:1])
        )
        return layer_number, num_heads, *linear_params, *self._floats(4, 12, spread=1)

    def _score(self) -> tuple:
        run = self._hot(["large", "", "Large", "é", "z", "🚀"])
        label = self._mostly(
            self.random.randrange(24, 36) / 4, _NULL_AND_NON_FINITE_VALUES, 0.95
        )
        prediction = self._mostly(
            self.random.randrange(96, 144) / 16, _NULL_AND_NON_FINITE_VALUES, 0.95
        )
        example_id = self._hot(self.ids[:60])
        batch_number = self.random.randrange(-2, 9, 2)
        return (
            run,
            example_id,
            batch_number,
            *self._codes(),
            label,
            prediction,
            self._instant(),
        )

    def _degenerate_runs(self) -> list[tuple]:
        cases = [
            ("single", 7.0, 7.5),
            ("broken", 7.0, math.nan),
            *(("flat", 7.1, 7 + n / 8) for n in range(7)),
        ]
        return [
            (run, 0, 0, 0, 0, 0, label, prediction, self._instant())
            for run, label, prediction in cases
        ]

    def _metric(self) -> tuple:
        run = self._hot(list(range(60)))
        metric = self.random.choice(
            ["val_loss", "val_loss", "r2_score", "train_loss", "VAL_LOSS", "mae"]
        )
        step = self._mostly(
            self.random.randrange(4),
            [-(2**31), -1, 65535, 65536, 2**20, 2**31 - 1],
            0.7,
        )
        value = self._mostly(
            self.random.randrange(-1, 6) / 4, _NULL_AND_NON_FINITE_VALUES, 0.75
        )
        return (
            f"experiment {run % 3 // 2}",
            f"run {run}",
            metric,
            step,
            value,
            self._instant(),
        )

    def _params(self) -> list[tuple]:
        return [
            (
                f"experiment {run % 3 // 2}",
                f"run {run}",
                name,
                self.random.choice(["0.001", "1e-3", "None", "", None]),
            )
            for run in range(8, 70)
            for name in self.random.sample(
                ["optimizer", "lr", "LR", "lr_scheduler", "batch_size"], 4
            )
        ]
