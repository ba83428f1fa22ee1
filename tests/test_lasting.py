"""Files read by header name, and tables that last from run to run."""

import pytest
from ledgerflow.sources.storage import TableStore


def land(root, name, day, text):
    folder = root / f"src_file={name}" / f"landed_at=2026-12-{day}T08%3A00%3A00Z"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_bytes(text.encode())


@pytest.fixture
def landing(tmp_path):
    """Made-up order files of three days, with columns in different orders."""
    root = tmp_path / "landing"
    land(root, "a.csv", 20, 'id,customer_id,city,order_date,amount\n1,7, Ulm ,2026-12-01,10.00\n2,7,"",2026-12-02,"1,249.00"\n3,8,,2026-13-01,5\n')
    land(root, "b.csv", 21, '\ufeffamount,note,city,"id",order_date\n12.50,x,"a ""b"",\r\n c",4,2026-12-03\n11.00,,"\\",1,2026-12-01\n')
    land(root, "c.csv", 21, "id,city\n")
    land(root, "d.csv", 22, "city,order_date,id,customer_id,amount\nUlm,2026-12-09,5,7,1.005\nid,order_date,x,,\n")
    return str(root)


def test_an_unfinished_run_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    first, other = TableStore(spark, root), TableStore(spark, root)
    first.commit("t", spark.range(3))
    assert not TableStore(spark, root).has("t")
    first.finish(day="x")
    first.commit("t", spark.range(9))
    again = TableStore(spark, root)
    assert again.read("t").count() == 3 and again.last["facts"] == {"day": "x"} and first.read("t").count() == 9
    with pytest.raises(RuntimeError, match="another run has finished"):
        other.finish()
