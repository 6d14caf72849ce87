import pytest


@pytest.fixture(params=["sf0.001", "odd", "empty"])
def corpus(request) -> str:
    """Return the root path of a test corpus. The edge-case corpus uses large-scale query plans."""
    if request.param == "sf0.001":
        return str(request.getfixturevalue("data_root") / request.param)
    if request.param == "odd":
        request.getfixturevalue("large_scale")
    return request.getfixturevalue(f"{request.param}_corpus")
