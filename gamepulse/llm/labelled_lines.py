"""A small labelled table of personal data: lines of text and what in them is private.

Everything in it is made up: the sentences are written for training, and names, numbers and
addresses are put together from random syllables and digits.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

#: What is marked: full names, home addresses, dates of birth, numbers of documents and
#: accounts, and phone numbers or mail addresses written in a form of their own.
KINDS = ("name", "address", "birth", "number", "contact")

SENTENCES = """
My name is {name} and I live at {address}.
Hello, I am {name}, please call me on {contact} after work.
Name: {name}
Full name: {name}, date of birth: {birth}
Customer: {name}, phone: {contact}
Contact {name} at {contact}
Dear {name}, thank you for your letter
Mr {name} was born on {birth} in a small town
Mrs. {name} and Dr. {name} signed the paper
Patient {name}, born {birth}, was seen today
DOB: {birth}
Date of birth {birth}
Her SSN is {number} and his is {number}
SSN: {number}
Passport number: {number}
Passport no. {number}, issued to {name}
Driver licence number {number}
IBAN: {number}
Please send the money to account number {number}
Tel: {contact}
Phone: {contact}
My mobile number is {contact}, or write to {contact}
E-mail: {contact}
Address: {address}
Ship to: {name}, {address}
She moved to {address} last year
Je m'appelle {name} et j'habite au {address}.
Nom : {name}
Née le {birth}, Madame {name}
Né le {birth}
Téléphone : {contact}
Adresse : {address}
Passeport numéro {number}
Ich heiße {name} und wohne in der {address}.
Frau {name}, geboren am {birth}
Herr {name}, Telefon: {contact}
Anschrift: {address}
Ausweisnummer: {number}
Me llamo {name} y vivo en {address}.
Nombre: {name}
Señor {name}, nacido el {birth}
Teléfono: {contact}
Dirección: {address}
DNI: {number}
The meeting was on {day} and the next is on {day}.
Published on {day}, version {digit}.{digit}
Chapter {digit} of {digit}: {Noise} {noise}
Copyright {year} {Noise} {Noise}. All rights reserved.
Licensed under CC BY-NC {digit}.0.
Order {long} was sent on {day}
The name of the {noise} is {noise} and it is {noise}
He was born in a {noise} and lives on {noise}
Her phone was {noise} at {noise}
The address of the {noise} is not {noise}
The number of {noise} is {digit}, not {digit}
We call {noise} a {noise} {Noise}
Please contact the {noise} for {noise}
token = "{hex}"
password: {hex}
Row {digit} | {noise} | {long} | {noise}
{Noise} and {Noise} went to {Noise} with {Noise} {Noise}.
Le {noise} est né de la {noise} et du {noise}
Der {Noise} heißt {noise} und wohne {noise}
El nombre de la {noise} es {noise}
{Noise} was sent to. {Noise} {Noise}. {noise} by to. {Noise} {noise} to. By {Noise} To.
{Noise} {noise} {again} {noise} {noise}
{Noise} by a to.\n{Noise} {noise} {noise} to. {Noise} | {Noise} {noise}
{again}
{again} {noise} {again}
{noise} at {noise} {noise} {noise}. At {noise} at {noise} on {noise}
{noise} {noise} {abroad} {noise}
{Noise} {abroad}, {noise} {noise}.
{noise} {server} {noise} {long} {noise}
"""
_STREETS = ("{digit} {word} Street", "{digit} {word} Road, {word}", "{digit} {word} Avenue, {word}", "{digit} rue {word}, {post} {word}", "{word}straße {digit}, {post} {word}", "Calle {word} {digit}, {post} {word}")
_MONTHS = "January February March April May June July August September October November December janvier mars juin août Januar März Juli enero marzo julio".split()
_SYLLABLES = "an ar be ca da de el en er fa ga he in jo ka la le li ma me mi na ne no or pa ra re ri ro sa se so ta te th ti to un va vi wa ión eau sch ñe ü".split()


class _Filler:
    """Random values for the slots of the sentences."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def digits(self, form: str) -> str:
        return re.sub("#", lambda _: str(self.rng.randrange(10)), form)

    def noise(self) -> str:
        return "".join(self.rng.choices(_SYLLABLES, k=self.rng.randint(1, 4)))

    def word(self) -> str:
        return "".join(self.rng.choices(_SYLLABLES[:-4], k=self.rng.randint(2, 3))).capitalize()

    def day(self) -> str:
        month = self.rng.choice(_MONTHS)
        form = self.rng.choice(["##/##/20##", "20##-##-##", f"1# {month} 20##", f"{month} 2#, 20##", f"# {month} 201#"])
        return self.digits(form)

    def fill(self, slot: str) -> str:
        rng, word = self.rng, self.word
        if slot == "name":
            return " ".join(word() for _ in range(rng.choice([2, 2, 2, 3])))
        if slot == "address":
            return re.sub(r"\{(\w+)\}", lambda m: self.fill(m[1]), rng.choice(_STREETS))
        if slot == "birth":
            return re.sub(r"\b20(?=\d\d\b)", "19", self.day())
        if slot == "number":
            letters = "".join(rng.choices("ABCDEFGHKLMNPRSTXYZ", k=2))
            forms = ["###-##-####", "###-##-####", "#########", letters[0] + "########", letters + "#######", "########" + letters[0], letters + "## #### #### #### #### ##"]
            return self.digits(rng.choice(forms))
        if slot == "contact":
            spelled = [f"{word().lower()} at {word().lower()} dot com", f"{word().lower()} [at] {word().lower()} [dot] org"]
            return self.digits(rng.choice(["(###) ###-####", "###-###-####", "0## #### ####", "0# ## ## ## ##", "### ### ###", *spelled]))
        plain = {"noise": self.noise, "Noise": lambda: self.noise().capitalize(), "word": word, "day": self.day}
        if slot in plain:
            return plain[slot]()
        if slot == "again":
            own = rng.choice([self.noise().capitalize(), self.noise() + ",", "at", "At", "to", "De,", "der", "on"])
            return " ".join([own] * rng.randint(3, 15))
        if slot == "hex":
            return "".join(rng.choices("0123456789abcdef", k=rng.randint(16, 32)))
        return self.digits({"digit": rng.choice(["#", "##", "1##"]), "year": "20##", "long": rng.choice(["#######", "################"]), "post": "#####", "abroad": rng.choice(["+1 (###) ###-####", "+44 ## #### ####"]), "server": "1##.##.##.1##"}[slot])


def labelled_rows(copies: int = 12, seed: int = 1) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Each sentence ``copies`` times with other values, in other text or alone: text and marked spans."""
    filler, rows = _Filler(seed), []
    rng = filler.rng
    for sentence in SENTENCES.strip().split("\n") * copies:
        text, spans = "", []
        around = ["".join(rng.choice(["", "", "|", "%%%", "!!"]) + filler.noise() + rng.choice([" ", " ", ", ", ". "]) for _ in range(rng.randint(0, 6))) for _ in range(2)]
        if rng.random() < 0.5:
            text = around[0].capitalize()
        for part in re.split(r"(\{\w+\})", sentence):
            value = filler.fill(part[1:-1]) if part.startswith("{") else part
            if part[1:-1] in KINDS:
                spans.append((len(text), len(text) + len(value), part[1:-1]))
            text += value
        rows.append((text + rng.choice([". ", " ", "\n", "! "]) + around[1], spans))
    rng.shuffle(rows)
    return rows


def labelled_table(spark: SparkSession, copies: int = 12, seed: int = 1) -> DataFrame:
    """The rows as a table: ``text`` and ``spans`` of begin, end (exclusive, in characters) and kind."""
    return spark.createDataFrame(labelled_rows(copies, seed), "text string, spans array<struct<begin: long, end: long, kind: string>>")
