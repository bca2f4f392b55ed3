import pytest

from clickloom.operators.tables import ValidationError, require_unique
from clickloom.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_file


def test_query_results_can_be_appended_to_a_loaded_table(spark, table, tmp_path):
    write_file(tmp_path / "files" / "a.tsv", "1\tone\n")
    warehouse = Warehouse(spark, "appended", str(tmp_path / "warehouse"))
    warehouse.create()
    warehouse.load_files("numbers", "id int, name string", str(tmp_path / "files"))
    warehouse.insert("numbers", table([("two", 2)], "name string, id int"))
    assert collect_sorted_rows(warehouse.table("numbers")) == [(1, "one"), (2, "two")]
    assert warehouse.describe() == {"numbers": [("id", "int"), ("name", "string")]}


def test_duplicate_keys_fail_validation(table):
    with pytest.raises(ValidationError, match="ids must be unique"):
        require_unique(table([(1,), (2,), (1,)], "id int"), ["id"], "ids")
