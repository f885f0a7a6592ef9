import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tenantlake.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-tests-")
    session = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: random words, copies, near copies, a shared passage, one
    word over and over, odd white space, short, empty and null ones."""
    import random

    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "Ab", "zz,", "#1"]
    rows = [" ".join(pick.choices(words, k=pick.randint(0, 160))) for _ in range(40)]
    passage = " ".join(pick.choices(words, k=60))
    near = rows[0].split() + pick.choices(words, k=120)
    for i in range(12):
        changed = list(near)
        changed[pick.randrange(len(near))] = f"new{i}"
        rows.append(" ".join(changed))
    rows += [rows[1], rows[1].upper(), passage, f"{rows[2]} {passage}", f"{passage}\n{rows[3]}", "a " * 80, "x", "x", "X y", "", " \n ", None, None]
    return dict(enumerate(rows))


SCHEMA = "doc_id long, text string, source string, id string, n int"


@pytest.fixture(scope="session")
def documents(spark, texts):
    """``texts`` with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "other", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
