import yaml

from tessera.plans import jobs
from tessera.sources.tables import read_table


def _expected(arch, reg):
    row = reg.get(arch)
    if row is None or row["config_yaml"] is None:
        return "NO_CONFIG", None
    if not row["has_model_file"]:
        return "NO_MODEL", None
    try:
        doc = yaml.safe_load(row["config_yaml"])
    except yaml.YAMLError:
        return "BAD_CONFIG", None
    model = doc.get("model") if isinstance(doc, dict) else None
    name = model.get("name") if isinstance(model, dict) else None
    classes = model.get("num_classes") if isinstance(model, dict) else None
    if name is None or str(name) != arch:
        return "NAME_MISMATCH", classes
    if arch != "xception":
        return "UNSUPPORTED", classes
    return None, classes


def test_validate_architectures_matches_direct_yaml_checks(spark, sf001):
    reg = {r.architecture: r.asDict() for r in read_table(spark, sf001, "architectures").collect()}
    got = jobs.validate_architectures(spark, sf001).collect()
    assert len(got) == read_table(spark, sf001, "training_jobs").count()
    for r in got:
        kind, classes = _expected(r.architecture, reg)
        assert r.error_kind == kind, r
        assert r.valid == (kind is None)
        if kind not in ("NO_CONFIG", "NO_MODEL", "BAD_CONFIG"):
            assert r.num_classes == classes
