"""Small test tables covering edge cases. All data, including the malformed CSV lines, is synthetic."""

import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve.sources.schemas import ID, LABEL, SCHEMAS, TIME_OFFSET

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "missing",
    "__rare__",
    "NA",
    "T",
    "t",
    "é",
    "é",
    "it's \\ ${x}",
    'a,"b"',
    "x\ny\r",
]

CSV_FILES = {
    "transaction_a.csv": [
        "transaction_id,is_fraud,transaction_dt,transaction_amt,product_cd,card1,card4,addr1,p_emaildomain",
        '1,0,100,1.5,"W,""x""",7, spaced ,.5,a.example',
        '1,0,100,1.5,"W,""x""",7, spaced ,.5,a.example',
        ' +2 ,"1",100,5.,NA,7,"null",1e3,back\\slash',
        "",
        "3,0",
        '4,0,100,1.5,bro"ken,7,,,',
        '5,0,100,1.5,"cut off',
        "6,0,100,1.5,W,7,v,1,a.example,extra",
        "transaction_id,is_fraud,transaction_dt,transaction_amt,product_cd,card1,card4,addr1,p_emaildomain",
        "9223372036854775808,0",
        "-9223372036854775808,0",
        "7.0,0",
        "\t8,0",
        "٩,0",
        ",0",
        " ",
        "10,0.0",
        "11,0,100,1e999",
        "12,0,100,Infinity",
        "13,0,100,1d",
        '14,0,100,1,"' + "long, " * 5000 + '"',
    ],
    "transaction_b.csv": [
        "card1,note,transaction_id,id_01",
        "5,x,2,unchecked",
        "bad,x,20,1",
    ],
    "transaction_c.csv": ["Transaction_ID,is_fraud", "30,1"],
    "transaction_d.csv": ["transaction_id,is_fraud"],
    "identity_a.csv": [
        "device_info,transaction_id,id_01",
        "one,1,-5",
        '"t,wo",1,',
        "three,2,x",
        "orphan,99,0",
    ],
    "other.csv": ["transaction_id,whole,gappy,empty", '1,"2",3,', "2,3,,NaN", "x"],
    "scored_a.csv": [
        "transaction_id,is_fraud,iso_score,gmm_score,ae_score",
        *(
            f"{i},{int(i % 3 == 0)},{i % 4 / 10},{50 + i % 7},0.{i}"
            for i in range(1, 140)
        ),
        "1,,0.9,1,1",
        "2,2,0.9,1,1",
        "3,1,0.9,,1",
        "x,1,0.9,1,1",
        "9001,1,0.1,1,1",
    ],
    "scored_b.csv": [
        "ae_score,gmm_score,iso_score,transaction_id",
        "7,8,9,3",
        "7,8,9,9001",
        "7,8,9,9002",
    ],
    "scored_c.csv": ["is_fraud,iso_score,gmm_score,ae_score", "0,1,1,1", "0,1,1,1"],
    "scored_d.csv": ["transaction_id,is_fraud,iso_score,gmm_score,ae_score"],
    "scored_e.csv": ["transaction_id,Is_Fraud,iso_score", "1,1,1"],
}


def write_rows(path, rows, column_types):
    """Write a list of dicts to a single Parquet file. Missing keys are written as null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _random_value(rng, dtype):
    if dtype == "string":
        return (
            EDGE_CASE_STRINGS[rng.integers(len(EDGE_CASE_STRINGS))]
            if rng.random() < 0.9
            else f"tail{rng.integers(30)}"
        )
    if dtype == "bigint":
        return 7 if rng.random() < 1 / 3 else int(rng.integers(100))
    if rng.random() < 0.2:
        return NULL_AND_NON_FINITE_VALUES[rng.integers(len(NULL_AND_NON_FINITE_VALUES))]
    return round(float(rng.standard_t(3)), 1)


def _rows(rng, table_name, ids):
    rows = [
        {name: _random_value(rng, dtype) for name, dtype in SCHEMAS[table_name].items()}
        for _ in ids
    ]
    for row, row_id in zip(rows, ids):
        row[ID], row[LABEL] = row_id, int(rng.random() < 0.2)
        row[TIME_OFFSET] = int(rng.integers(-20, 400)) * 43_201
    return rows


def _with_duplicates(rows):
    """Append duplicates of a few rows, skewed so that the first row makes up about a third of the result."""
    return rows + [rows[0]] * (len(rows) // 2) + rows[5:15]


def write_edge_case_tables(output_dir, model_dir):
    rng = np.random.default_rng(0)
    train = _rows(rng, "train_transaction", range(2**31 - 400, 2**31))
    for row_idx, row in enumerate(train):
        row.update(
            v1=None,
            v2=0.1,
            card4=(
                "one percent"
                if row_idx < 4
                else "just above" if row_idx < 9 else "rest"
            ),
        )
        row.update(m1=None, m2="always")
    test = _rows(rng, "test_transaction", range(2**31, 2**31 + 120))
    for row in test[::3]:
        row.update(m2="never seen", card4="one percent", c1=4e4)
    for row in test:
        row.update(v3=None)
    scored = _rows(rng, "scored_transaction", range(1200))
    for row in scored:
        row[TIME_OFFSET] //= 10
    for row in scored[::4]:
        row.update(iso_score=9.0, ae_score=9.0, gmm_score=9.0)
    for row in scored[1::10]:
        row[LABEL] = None
    tables = {
        "train_transaction": train,
        "train_identity": _rows(
            rng, "train_identity", range(2**31 - 300, 2**31 + 30, 3)
        ),
        "test_transaction": _with_duplicates(test),
        "test_identity": _rows(rng, "test_identity", range(2**31, 2**31 + 150, 3)) * 2,
        "scored_transaction": _with_duplicates(scored[8:] + scored[:8]),
        "csv_line": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in CSV_FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ],
    }
    for name, rows in tables.items():
        write_rows(
            output_dir / f"{name}.parquet",
            [rows[i] for i in rng.permutation(len(rows))],
            SCHEMAS[name],
        )
    for model_file in Path(model_dir).glob("model_*.parquet"):
        shutil.copyfile(model_file, output_dir / model_file.name)
