"""Rule builders. Each function returns a dict in the stored format, ready for `json.dumps`."""


def make_leaf(kind: str, operator: str, value: object) -> dict:
    return {"id": kind, "operator": operator, "value": value}


def similar_to(text: str, threshold: float, operator: str = "greater") -> dict:
    return {
        "id": "Similarity",
        "operator": operator,
        "text": text,
        "threshold": threshold,
    }


def every(*members: dict) -> dict:
    """Build an AND group, which is true if all members are true."""
    return {"condition": "AND", "not": False, "rules": list(members)}


def either(*members: dict) -> dict:
    """Build an OR group, which is true if any member is true."""
    return {"condition": "OR", "not": False, "rules": list(members)}


def neither(*members: dict) -> dict:
    """Build a negated OR group, which is true only if all members are false (not unknown)."""
    return {"condition": "OR", "not": True, "rules": list(members)}
