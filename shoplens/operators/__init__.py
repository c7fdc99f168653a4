"""DataFrame -> DataFrame transforms, one module per dashboard area.

``loading`` (typed loading, de-duplication), ``consumption``, ``overview``,
``profile``, ``orders``, ``retention``, ``repurchase``, ``rfm``, ``search``,
``reports`` and ``maintenance`` hold the business logic; ``spine`` (dense
series) and ``distributed`` (global positions, running totals, exact
percentiles) are shared building blocks.
"""
