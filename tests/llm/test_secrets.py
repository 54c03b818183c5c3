"""Secrets that leave few choices for a surrogate."""

from tillroll.llm import surrogates

# made up for the test: nobody's secrets
MASKED = ["password: ********", "token = --------", "secret: ====|===="]
SIGNS = "password: !@#$%^&*("


def test_masked_secrets_stay_and_all_others_go(documents):
    assert not any(surrogates.find_entities(text) for text in MASKED)
    found = sorted(surrogates.pseudonymise(documents([*MASKED, SIGNS]), "key").collect())
    assert [r["text"] for r in found[:3]] == MASKED
    assert [s["kind"] for s in found[3]["surrogates"]] == ["secret"] and "!@#" not in found[3]["text"]


def test_every_secret_has_more_surrogates_than_attempts():
    for value in ("!@#$%^&*(", "-------1", "12345678"):
        drawn = {surrogates.surrogate("key", "secret", value, attempt) for attempt in range(50)}
        assert len(drawn) == 50 and value not in drawn
