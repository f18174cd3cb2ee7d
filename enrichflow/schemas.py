"""Fixed names and schemas shared by the jobs."""

from pyspark.sql.types import StringType, StructField, StructType

# Fixed layout of the classified products table, in this order.
CLASSIFIED_COLUMNS = [
    "item", "nome", "marca", "tamanho", "produto_base", "categoria", "comestivel", "id",
]
# The seven attributes a model answer carries for each item (the id is always recomputed).
ANSWER_FIELDS = CLASSIFIED_COLUMNS[:7]
# The six label attributes besides the item itself.
LABEL_FIELDS = CLASSIFIED_COLUMNS[1:7]

CLASSIFIED_SCHEMA = StructType([StructField(c, StringType(), True) for c in CLASSIFIED_COLUMNS])

# Allowed label values: category is food, drink or non-food; edible is yes or no.
CATEGORY_VALUES = ["Alimento", "Bebida", "Não Alimento"]
EDIBLE_VALUES = ["SIM", "NÃO"]

# Top-level fields of a scraped offer line kept by the raw offers table.
OFFER_FIELDS = [
    "product", "price", "store", "url", "ean", "scraped_at",
    "DI_SEQUENCE_NUMBER", "DI_OPERATION_TYPE", "ODQ_CHANGEMODE", "ODQ_ENTITYCNTR",
]
OFFER_SCHEMA = StructType([StructField(c, StringType(), True) for c in OFFER_FIELDS])

# Extractor bookkeeping, rescue and lineage columns removed before deduplication.
BOOKKEEPING_COLUMNS = [
    "DI_SEQUENCE_NUMBER", "DI_OPERATION_TYPE", "ODQ_CHANGEMODE", "ODQ_ENTITYCNTR",
    "_rescued_data", "DATASOURCE",
]

RESCUED_COLUMN = "_rescued_data"
SOURCE_COLUMN = "DATASOURCE"

# Load-control log.
LOAD_LOG_SCHEMA = StructType([
    StructField("TABLENAME", StringType(), True),
    StructField("MESSAGE", StringType(), True),
])

# Items per model request, chosen so that an answer fits the output token limit.
BATCH_SIZE = 10
# Output tokens a model answer may use.
MAX_OUTPUT_TOKENS = 1100
# Runs in which an item may fail before it is no longer sent.
MAX_FAILED_ATTEMPTS = 3
