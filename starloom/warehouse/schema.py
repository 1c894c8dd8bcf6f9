"""Warehouse table definitions.

Names and labels are in Portuguese. The ``sk_`` prefix marks a surrogate key and ``nk_`` marks a
natural key, which is the ID in the order system.
"""

from starloom.functions.money import MONEY_TYPE
from starloom.operators.merges import IS_CURRENT_COL, VALID_FROM_COL, VALID_TO_COL
from starloom.sources import order_system
from starloom.sources.order_system import COMMITTED_COL, MODIFIED_COL
from starloom.sources.tables import RUN_TIMESTAMP_DEFAULT, Field, Table, fields, text

SALE_MONTH_COL = "ano_mes"
FIRST_COMMIT_COL = "first_committed_at"
LAST_COMMIT_COL = "last_committed_at"


def _required_fields(**types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, sql_type, required=True) for name, sql_type in types.items()
    )


def _dimension_table(
    entity: str, *attributes: Field, partition: str | None = None
) -> Table:
    surrogate_key = f"sk_{entity}"
    natural_key = f"nk_{entity}"
    key_fields = _required_fields(**{surrogate_key: "bigint", natural_key: "bigint"})
    return Table(
        f"dim_{entity}",
        (*key_fields, *attributes),
        natural_key,
        surrogate_key,
        partition,
    )


VALIDITY_FIELDS = (
    Field(VALID_FROM_COL, "date"),
    Field(VALID_TO_COL, "date"),
    Field(IS_CURRENT_COL, "boolean", default="true"),
)


def _scd2_dimension_table(entity: str, *attributes: Field) -> Table:
    """Define an SCD Type 2 dimension, with immutable expired rows in an append-only partition."""
    modified_field = Field(MODIFIED_COL, "timestamp_ntz")
    return _dimension_table(
        entity, *attributes, *VALIDITY_FIELDS, modified_field, partition=IS_CURRENT_COL
    )


DIM_DATE = Table(
    "dim_tempo",
    (
        *_required_fields(
            sk_tempo="bigint",
            data_completa="date",
            ano="int",
            trimestre="int",
            mes="int",
        ),
        text("nome_mes", 20, required=True),
        *_required_fields(semana_ano="int", dia="int"),
        text("dia_semana", 10, required=True),
        *_required_fields(eh_fim_semana="boolean"),
    ),
    key="data_completa",
    surrogate="sk_tempo",
)
DIM_PRODUCT = _scd2_dimension_table(
    "produto",
    text("nome_produto", 100, required=True),
    text("numero_produto", 50),
    text("cor", 30),
    text("tamanho", 10),
    *fields(peso="decimal(10,4)", preco_lista=MONEY_TYPE, custo_padrao=MONEY_TYPE),
    text("subcategoria", 100),
    text("categoria", 100),
    text("classe", 10),
    text("linha_produto", 10),
)
DIM_CUSTOMER = _scd2_dimension_table(
    "cliente",
    text("nome_completo", 200),
    text("tipo_cliente", 20),
    text("nome_loja", 100),
    text("email", 100),
    text("telefone", 25),
    text("territorio", 100),
    text("regiao", 100),
    text("pais", 10),
    text("estado", 100),
    text("cidade", 100),
    text("cep", 20),
)
DIM_SALESPERSON = _scd2_dimension_table(
    "vendedor",
    text("nome_completo", 200),
    text("cargo", 100),
    text("territorio", 100),
    text("regiao", 100),
    text("pais", 10),
    *fields(cota_anual=MONEY_TYPE, bonus_ytd=MONEY_TYPE, comissao_pct="decimal(5,4)"),
)
DIM_TERRITORY = _dimension_table(
    "territorio",
    text("nome_territorio", 100, required=True),
    text("pais", 10),
    text("grupo", 100),
)
DIM_PROMOTION = _dimension_table(
    "promocao",
    text("descricao", 255),
    text("tipo_desconto", 100),
    text("categoria", 100),
    *fields(
        percentual_desconto="decimal(5,4)",
        quantidade_min="int",
        quantidade_max="int",
        data_inicio="timestamp_ntz",
        data_fim="timestamp_ntz",
    ),
)

MEASURE_FIELDS = (
    *_required_fields(quantidade="int", preco_unitario=MONEY_TYPE),
    Field("desconto_unitario", MONEY_TYPE, required=True, default="0"),
    Field("custo_padrao", MONEY_TYPE),
    *_required_fields(receita_bruta=MONEY_TYPE, receita_liquida=MONEY_TYPE),
    *fields(
        custo_total=MONEY_TYPE,
        lucro_bruto=MONEY_TYPE,
        margem_percentual="decimal(10,4)",
        frete_rateado=MONEY_TYPE,
        imposto_rateado=MONEY_TYPE,
    ),
)
MEASURE_NAMES = tuple(field.name for field in MEASURE_FIELDS)

# Measures that an upsert updates on an existing line. The rest keep their initial values.
REFRESHED_MEASURES = (
    "quantidade",
    "preco_unitario",
    "receita_bruta",
    "receita_liquida",
    "custo_total",
    "lucro_bruto",
    "margem_percentual",
)

FACT_SALES = Table(
    "fato_vendas",
    (
        *_required_fields(sk_venda="bigint", nk_pedido="bigint", nk_detalhe="bigint"),
        *_required_fields(sk_tempo="bigint", sk_produto="bigint", sk_cliente="bigint"),
        *fields(sk_vendedor="bigint", sk_territorio="bigint", sk_promocao="bigint"),
        *MEASURE_FIELDS,
        Field("data_carga", "timestamp_ntz", default=RUN_TIMESTAMP_DEFAULT),
        Field("data_atualizacao", "timestamp_ntz", default=RUN_TIMESTAMP_DEFAULT),
        # Commit times of the line versions that supplied the insert-only and the refreshed
        # columns, respectively. Streaming loads use them to order changes.
        Field(FIRST_COMMIT_COL, "timestamp_ntz"),
        Field(LAST_COMMIT_COL, "timestamp_ntz"),
        Field(SALE_MONTH_COL, "int", required=True),
    ),
    key="nk_detalhe",
    surrogate="sk_venda",
    partition=SALE_MONTH_COL,
    gathered=True,
    sort_by=("nk_detalhe",),
)

CONTROL = Table(
    "etl_controle",
    (
        Field("id", "bigint", required=True),
        text("nome_processo", 50, required=True),
        *fields(ultima_execucao="timestamp_ntz", ultimo_registro="timestamp_ntz"),
        *fields(registros_inseridos="bigint", registros_atualizados="bigint"),
        text("status", 20),
        Field("mensagem", "string"),
    ),
    key="nome_processo",
    surrogate="id",
    partition="nome_processo",
)

SCD2_DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_SALESPERSON)
SOURCED_DIMENSIONS = (*SCD2_DIMENSIONS, DIM_TERRITORY, DIM_PROMOTION)
OPTIONAL_DIMENSIONS = (DIM_SALESPERSON, DIM_TERRITORY, DIM_PROMOTION)
LOADED_TABLES = (DIM_DATE, *SOURCED_DIMENSIONS, FACT_SALES)
WAREHOUSE_TABLES = (*LOADED_TABLES, CONTROL)

# Maps each warehouse table to the source table it is loaded from.
DIMENSION_SOURCE_TABLES = {
    DIM_PRODUCT: order_system.PRODUCTS,
    DIM_CUSTOMER: order_system.CUSTOMER_ACCOUNTS,
    DIM_SALESPERSON: order_system.SALESPEOPLE,
    DIM_TERRITORY: order_system.TERRITORIES,
    DIM_PROMOTION: order_system.SPECIAL_OFFERS,
    FACT_SALES: order_system.ORDER_DETAILS,
}

# Staging schema for order lines, before natural keys are resolved to surrogate keys.
SALES_LINES = Table(
    "sales_lines",
    (
        *_required_fields(nk_pedido="bigint", nk_detalhe="bigint", data_venda="date"),
        *_required_fields(nk_produto="bigint", nk_cliente="bigint"),
        *fields(nk_vendedor="bigint", nk_territorio="bigint", nk_promocao="bigint"),
        *MEASURE_FIELDS,
        Field(MODIFIED_COL, "timestamp_ntz"),
    ),
    key="nk_detalhe",
)

# Log of the lines rejected by loads, stored alongside the warehouse tables.
QUARANTINE = Table(
    "etl_rejeitados",
    (
        *fields(
            run_ts="timestamp_ntz",
            nk_detalhe="bigint",
            nk_pedido="bigint",
            data_venda="date",
        ),
        *fields(nk_produto="bigint", nk_cliente="bigint", receita_liquida=MONEY_TYPE),
        Field(MODIFIED_COL, "timestamp_ntz"),
        *fields(
            missing_date="boolean",
            missing_product="boolean",
            missing_customer="boolean",
        ),
        Field(COMMITTED_COL, "timestamp_ntz"),
        Field("run_date", "date"),
    ),
    partition="run_date",
)
