"""Common stop words for English, German, French and Spanish."""

ENGLISH = """a about after all also an and are as at be been but by can each for from had has have
he her his how i if in is it its not of on or she so than that the their then there they this to
was we were what when where which who why will with would you"""
GERMAN = """aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für
hat im ist mit nach nicht sich sie sind und von war wie wird zu zum"""
FRENCH = """à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus
pour que qui se sont sur un une vous"""
SPANISH = """al como con del el este las lo los más no para pero por su sus una y"""

STOP_WORDS = frozenset(f"{ENGLISH} {GERMAN} {FRENCH} {SPANISH}".split())
