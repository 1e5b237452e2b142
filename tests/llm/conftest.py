import pytest

from stowkeep.session import overriding


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, since the test corpora are tiny and the operators have many stages."""
    if "spark" not in request.fixturenames:
        yield
        return
    with overriding(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
