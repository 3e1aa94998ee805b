"""A 3D spatial grid over the earth, indexed by a locality-preserving Z-order (Morton) curve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.sphere import EARTH_RADIUS_KM, cartesian_km

AXES = ("x", "y", "z")

# Level-0 cells are 6.25 m wide, so a 21-bit index covers the earth's diameter.
CELLS_PER_KM = 160

# The shifts and masks that spread 21 bits over every third bit of a long.
_BIT_SPREAD_MASKS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def cell(coordinate_km: Column, level: Column | int = 0) -> Column:
    """Return the cell index along one axis at ``level``. Each level doubles the cell width."""
    return F.call_function("shiftright", subcell_index(coordinate_km, 0), F.lit(level))


def subcell_index(coordinate_km: Column, depth: int) -> Column:
    """Return the subcell index along one axis after bisecting level-0 cells ``depth`` times."""
    return F.floor((coordinate_km + EARTH_RADIUS_KM) * (CELLS_PER_KM * 2**depth))


def level_for_width(width_km: Column) -> Column:
    """Return the finest level whose cells are at least ``width_km`` wide."""
    return F.greatest(F.ceil(F.log2(width_km * CELLS_PER_KM)), F.lit(0)).cast("int")


def with_lattice_position(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y``, ``z`` and ``curve``, the Z-order index of the point's level-0 cell."""
    cartesian = points.withColumns(cartesian_km("latitude", "longitude"))
    bit_columns = [f"_{axis}_bits" for axis in AXES]
    encoded = cartesian.withColumns(
        {name: cell(F.col(axis)) for name, axis in zip(bit_columns, AXES)}
    )
    for shift, mask in _BIT_SPREAD_MASKS:
        encoded = encoded.withColumns(
            {
                name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
                for name in bit_columns
            }
        )
    z_order_expr = " | ".join(
        f"shiftleft({name}, {offset})" for offset, name in enumerate(bit_columns)
    )
    return encoded.selectExpr(*cartesian.columns, f"{z_order_expr} AS curve")
