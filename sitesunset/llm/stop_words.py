"""Common stop words in English, German, French and Spanish."""

ENGLISH = "a an and are as at be by for from have in is it not of on or that the this to was with"
GERMAN = "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu"
FRENCH = "au dans de des du en est et il la le les par pas pour que qui sur un une"
SPANISH = "al con de del el en es la las los no para por que se su un una y"

STOP_WORDS = tuple(sorted(set(f"{ENGLISH} {GERMAN} {FRENCH} {SPANISH}".split())))
