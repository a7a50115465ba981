"""Column expressions shared by the warehouse layers.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Genotype texts and the number of ALT copies they carry (unphased and phased).
HOM_REF_GENOTYPES = ("0/0", "0|0")
HET_GENOTYPES = ("0/1", "0|1", "1/0", "1|0")
HOM_ALT_GENOTYPES = ("1/1", "1|1")
# Genotypes with no called allele.
NO_CALL_GENOTYPES = ("./.", ".|.")

# Accepted variant classes, in the order the classifier tests them.
VARIANT_CLASSES = ("SNV", "INSERTION", "DELETION", "MNP", "OTHER")

NULL_KEY_PART = "_NULL_"
KEY_SEPARATOR = "_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_key(chromosome: ColumnOrName = "chromosome", position: ColumnOrName = "position",
                ref: ColumnOrName = "ref_allele", alt: ColumnOrName = "alt_allele") -> Column:
    """Natural variant key ``chrom_pos_ref_alt``; null when any part is null."""
    sep = F.lit(KEY_SEPARATOR)
    return F.concat(_col(chromosome), sep, _col(position).cast("string"), sep,
                    _col(ref), sep, _col(alt))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case md5 hex of the parts joined by ``_``; a null part reads ``_NULL_``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def utc_text(ts: ColumnOrName) -> Column:
    """A timestamp as text in UTC, whatever the session's time zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def md5_hex(c: ColumnOrName) -> Column:
    """Plain md5 hex of one column (null stays null)."""
    return F.md5(_col(c).cast("string"))


def classify_variant(ref: ColumnOrName = "ref_allele", alt: ColumnOrName = "alt_allele") -> Column:
    """SNV / INSERTION / DELETION / MNP, or OTHER for ``*`` and symbolic ``<..>`` alleles."""
    r, a = _col(ref), _col(alt)
    lr, la = F.char_length(r), F.char_length(a)
    return (F.when((a == "*") | a.startswith("<"), F.lit("OTHER"))
            .when((lr == 1) & (la == 1), F.lit("SNV"))
            .when(lr < la, F.lit("INSERTION"))
            .when(lr > la, F.lit("DELETION"))
            .otherwise(F.lit("MNP")))


def genotype_dosage(gt: ColumnOrName = "genotype") -> Column:
    """ALT-allele dosage 0/1/2 of a biallelic genotype text; null for anything else."""
    g = _col(gt)
    return (F.when(g.isin(*HOM_REF_GENOTYPES), F.lit(0))
            .when(g.isin(*HET_GENOTYPES), F.lit(1))
            .when(g.isin(*HOM_ALT_GENOTYPES), F.lit(2))
            .otherwise(F.lit(None).cast("int")))


def called_alleles(gt: ColumnOrName = "genotype") -> Column:
    """Number of called alleles: 0 for a no-call genotype, else 2."""
    g = _col(gt)
    return F.when(g.isin(*NO_CALL_GENOTYPES), F.lit(0)).otherwise(F.lit(2))


def genotype_alleles(gt: ColumnOrName = "genotype") -> Column:
    """Allele codes of a genotype split on ``/`` or ``|``."""
    return F.split(_col(gt), r"[/|]")


def allele_aware_dosage(gt: ColumnOrName, allele_code: ColumnOrName) -> Column:
    """Copies of one specific allele code (``alt_idx + 1``) in a genotype."""
    code = _col(allele_code).cast("string")
    return F.size(F.filter(genotype_alleles(gt), lambda a: a == code)).cast("int")


def allele_aware_called(gt: ColumnOrName) -> Column:
    """0 when any allele of the genotype is a no-call ``.``, else 2."""
    return F.when(F.array_contains(genotype_alleles(gt), "."), F.lit(0)).otherwise(F.lit(2))


def pct(num: ColumnOrName, den: ColumnOrName, digits: int | None = 1) -> Column:
    """``100 * num / den`` as double, null when the denominator is 0 or null."""
    ratio = F.lit(100.0) * _col(num).cast("double") / F.nullif(_col(den).cast("double"), F.lit(0.0))
    return F.round(ratio, digits) if digits is not None else ratio


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return _col(num).cast("double") / F.nullif(_col(den).cast("double"), F.lit(0.0))


def bucketize(value: ColumnOrName, upper_bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label a value by inclusive upper bounds; the last label takes everything above.

    ``len(labels)`` must be ``len(upper_bounds) + 1``.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need one more label than bounds")
    v = _col(value)
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(v <= bound, F.lit(label)) if expr is None else expr.when(v <= bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def right_closed_bin(value: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName, n: int) -> Column:
    """Equal-width bin 0..n-1 over [lo, hi], right-closed, the minimum in bin 0."""
    v, low, high = _col(value), _col(lo), _col(hi)
    width = (high - low).cast("double") / F.lit(float(n))
    raw = F.greatest(F.ceil((v - low).cast("double") / width), F.lit(1)) - 1
    return F.when(high == low, F.lit(0)).otherwise(F.least(raw, F.lit(n - 1))).cast("int")


def sample_id_from_file(path: ColumnOrName) -> Column:
    """Sample id = file name text before its first ``.``."""
    name = F.element_at(F.split(_col(path), "/"), -1)
    return F.substring_index(name, ".", 1)


def chr_prefixed(contig: ColumnOrName) -> Column:
    """``22`` becomes ``chr22``; names already starting with ``chr`` stay unchanged."""
    c = _col(contig)
    return F.when(c.startswith("chr"), c).otherwise(F.concat(F.lit("chr"), c))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` (end minus start)."""
    return F.datediff(_col(end), _col(start))


def seeded_hash(seed: int, *cols: ColumnOrName) -> Column:
    """Stable 64-bit hash of the columns under a seed, independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
