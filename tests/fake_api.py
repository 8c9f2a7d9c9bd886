"""A made-up demand API for the reader tests: answers from fixed pages.

Region TOTAL5 holds five records served two per page; region FLAKY fails
with HTTP 500 once per offset before answering; region SHORT announces
five records but stops after two; region DOWN always fails.
"""

import json

_calls: dict = {}


def _records(region, n):
    return [{"period": f"2024-01-0{i + 1}", "respondent": region,
             "respondent-name": f"{region} area", "type": "D", "type-name": "Demand",
             "value": str(1000 + i), "value-units": "megawatthours"} for i in range(n)]


def get(url, params, timeout):
    region = params["facets[respondent][]"]
    offset, length = int(params["offset"]), int(params["length"])
    if region == "DOWN":
        return 500, None
    if region == "FLAKY":
        # odd-numbered calls for an offset fail, so each page succeeds on retry
        key = (region, offset)
        _calls[key] = _calls.get(key, 0) + 1
        if _calls[key] % 2 == 1:
            return 500, json.dumps({"error": "try again"})
    total = 2 if region == "SHORT" else 5
    data = _records(region, total)[offset:offset + length]
    announced = 5 if region in ("SHORT",) else total
    return 200, json.dumps({"response": {"total": announced, "data": data}})
