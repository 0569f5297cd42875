"""Learned weights and fingerprints match plain, slow versions on small inputs that the tests make up."""

import math
import random

import numpy as np

from revlens.llm import fingerprints, quality


def test_updates_equal_a_plain_version():
    rng = random.Random(5)
    examples = []
    for _ in range(80):
        index = sorted(rng.sample(range(40), 6)) + [quality.BUCKETS]
        label = int(index[0] < 6) if rng.random() < 0.9 else rng.randrange(2)
        examples.append((np.array(index), np.array([rng.random() * 3 for _ in range(6)] + [1.0]), label))

    alpha, beta, l1, l2 = 0.3, 1.0, 0.02, 0.1
    z, n = {}, {}

    def weight(i):
        if abs(z.get(i, 0.0)) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(2):
        for index, values, label in examples:
            old = [weight(i) for i in index]
            chance = 1 / (1 + math.exp(-sum(w * v for w, v in zip(old, values))))
            for i, w, v in zip(index, old, values):
                g = (chance - label) * v
                rate = (math.sqrt(n.get(i, 0.0) + g * g) - math.sqrt(n.get(i, 0.0))) / alpha
                z[i], n[i] = z.get(i, 0.0) + g - rate * w, n.get(i, 0.0) + g * g

    got = quality.ftrl(examples, 2, alpha, beta, l1, l2)
    assert np.allclose([got[i] for i in sorted(z)], [weight(i) for i in sorted(z)], atol=1e-9)
    assert np.count_nonzero(got) == sum(weight(i) != 0 for i in z) > 10


def test_likeness_of_fingerprints_follows_exact_likeness(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    pairs = []
    for i in range(120):
        first = [word() for _ in range(rng.choice([3, 40, 100, 900]))]
        kept = int(len(first) * rng.random())
        pairs.append((i, " ".join(first), " ".join(first[:kept] + [word() for _ in range(len(first) - kept)])))
    shingles = lambda text: {tuple(text.split()[i:i + 5]) for i in range(max(1, len(text.split()) - 4))}
    want = {i: (len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)), len(shingles(a) | shingles(b))) for i, a, b in pairs}
    df = spark.createDataFrame(pairs, "id int, a string, b string")
    prints = df.select("id", fingerprints.fingerprint(df["a"]).alias("a"), fingerprints.fingerprint(df["b"]).alias("b"))
    got = {r.id: r.near for r in prints.select("id", fingerprints.resemblance(prints["a"], prints["b"]).alias("near")).collect()}
    errors = {i: got[i] - exact for i, (exact, _) in want.items()}
    assert all(abs(errors[i]) < 1e-12 for i, (_, either) in want.items() if either <= fingerprints.SIZE)
    assert max(map(abs, errors.values())) < 0.2 and abs(sum(errors.values())) / len(errors) < 0.02
    assert prints.limit(0).select(fingerprints.resemblance(prints["a"], prints["b"])).collect() == []
