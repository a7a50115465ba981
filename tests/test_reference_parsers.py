"""GFF3 and annotation VCF parsing."""

from __future__ import annotations

from cohort_lake.sources.reference import annotation_lines_to_rows, gff3_lines_to_genes
from tests.conftest import rows

# Made-up GFF3 lines: a comment, a gene, a gene without a name, a transcript and a short line.
GFF3 = [
    "##gff-version 3",
    "chr1\tsrc\tgene\t100\t200\t.\t+\t.\tgene_id=ENSG1.12;gene_name=AAA;gene_type=protein_coding",
    "chr1\tsrc\tgene\t150\t900\t.\t-\t.\tgene_id=ENSG2;gene_type=lncRNA",
    "chr1\tsrc\ttranscript\t100\t200\t.\t+\t.\tgene_id=ENSG1.12;gene_name=AAA",
    "chr1\tsrc\tgene\t100\t200\t.\t+\t.",
    "chr2\tsrc\tgene\t5\t5\t.\t+\t.\tgene_name=B=C;gene_id=ENSG3.1;gene_type=misc",
]


def test_gff3_genes(spark):
    df = spark.createDataFrame([(l,) for l in GFF3], "line string")
    got = rows(gff3_lines_to_genes(df))
    assert got == [
        ("chr1", 100, 200, "+", "ENSG1", "AAA", "protein_coding"),
        ("chr1", 150, 900, "-", "ENSG2", None, "lncRNA"),
        ("chr2", 5, 5, "+", "ENSG3", "B=C", "misc"),
    ]


# Made-up annotation records: absent keys, two ALTs, a prefix-sharing key and '.' IDs.
ANNOTATION = [
    "##fileformat=VCFv4.1",
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
    "22\t10\trs5\tA\tG,T\t.\t.\tCLNSIG=Pathogenic;CLNDNINCL=x;CLNDN=D1|D2;GENEINFO=G:1",
    "chr22\t20\t.\tC\tA\t.\t.\tCLNREVSTAT=criteria_provided;CLNDN=a=b",
]


def test_annotation_rows(spark):
    df = spark.createDataFrame([(l,) for l in ANNOTATION], "line string")
    got = rows(annotation_lines_to_rows(df))
    assert got == [
        ("22", 10, "A", "G", "rs5", "Pathogenic", "D1|D2", "", "G:1"),
        ("22", 10, "A", "T", "rs5", "Pathogenic", "D1|D2", "", "G:1"),
        ("chr22", 20, "C", "A", None, "", "a=b", "criteria_provided", ""),
    ]
